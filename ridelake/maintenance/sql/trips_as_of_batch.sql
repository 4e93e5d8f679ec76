-- uses: typed_versions
WITH states AS (
    SELECT *
    FROM (SELECT *, unnest([0, 30, 59, 60])::BIGINT AS as_of_batch FROM typed_versions)
    WHERE batch_no IS NULL OR batch_no <= as_of_batch
    QUALIFY version = max(version) OVER (PARTITION BY as_of_batch, tripid)
)
SELECT as_of_batch, start_station_id, count(*) AS num_trips, sum(duration)::BIGINT AS total_duration_mins
FROM states
WHERE is_insert
GROUP BY ALL
