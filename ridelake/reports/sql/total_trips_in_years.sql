-- uses: trips_with_weather
SELECT count(*) AS num_trips FROM trips_with_weather WHERE year(starttime) IN (2020, 2021)
