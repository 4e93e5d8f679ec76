-- uses: trips_with_weather
SELECT start_borough, gender, count(*) AS num_trips, count(temp_avg_c) AS trips_with_temp, min(dob) AS earliest_dob
FROM trips_with_weather
GROUP BY ALL
