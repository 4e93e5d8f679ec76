-- uses: typed_trips, daily_weather
SELECT
    (floor(round(temp_avg_c, 6) / 5) * 5)::INT AS temp_band_c,
    tot_precip_mm > 0 AS wet,
    count(DISTINCT (observation_date, day_of_year)) AS num_days,
    count(tripid) AS num_trips,
    num_trips / num_days AS trips_per_day,
    avg(duration) AS avg_duration_mins
FROM daily_weather
LEFT JOIN typed_trips ON starttime::DATE = observation_date
WHERE temp_avg_c IS NOT NULL AND tot_precip_mm IS NOT NULL
GROUP BY temp_band_c, wet
