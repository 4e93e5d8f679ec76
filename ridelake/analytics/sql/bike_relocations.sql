-- uses: consecutive_rides
SELECT
    left_at AS from_station_id,
    start_station_id AS to_station_id,
    count(*) AS num_moves,
    count(DISTINCT bikeid) AS num_bikes,
    avg(epoch(starttime - idle_since)) / 3600 AS avg_idle_hours
FROM consecutive_rides
WHERE starttime >= idle_since AND start_station_id != left_at
GROUP BY ALL
