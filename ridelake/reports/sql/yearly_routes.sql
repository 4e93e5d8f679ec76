-- uses: trips_with_distance
SELECT
    year(starttime)::INT AS start_year,
    start_station,
    end_station,
    count(*) AS num_trips,
    round(avg(duration))::BIGINT AS avg_duration_mins,
    trunc(avg(kilometres)::DECIMAL(28, 10), 1)::DOUBLE AS avg_distance_kms
FROM trips_with_distance
WHERE starttime IS NOT NULL
GROUP BY ALL
