-- uses: trips_with_distance
SELECT
    time_bucket(INTERVAL 1 HOUR, starttime) AS hour,
    count(*) AS num_trips,
    round(avg(duration))::BIGINT AS avg_duration_mins,
    trunc(avg(kilometres)::DECIMAL(28, 10), 1)::DOUBLE AS avg_distance_kms
FROM trips_with_distance
WHERE start_station = 'Lantern Quay & Tallow Row'
GROUP BY ALL
