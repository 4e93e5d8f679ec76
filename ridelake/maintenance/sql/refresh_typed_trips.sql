-- uses: latest_versions
SELECT
    starttime::DATE AS start_day,
    count(*) AS num_trips,
    sum(duration)::BIGINT AS total_duration_mins,
    min(tripid) AS min_tripid,
    max(tripid) AS max_tripid
FROM latest_versions
WHERE is_insert
GROUP BY ALL
