-- uses: typed_trips
SELECT
    start_station_id,
    end_station_id,
    count(*) AS num_trips,
    (sum(duration) * 100 // nullif(count(duration), 0))::DOUBLE / 100 AS avg_duration_mins
FROM typed_trips
WHERE year(starttime) = 2020
GROUP BY ALL
