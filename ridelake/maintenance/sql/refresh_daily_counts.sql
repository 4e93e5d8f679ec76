-- uses: latest_versions
SELECT starttime::DATE AS start_day, count(*) AS num_trips, coalesce(sum(duration), 0)::BIGINT AS total_duration_mins
FROM latest_versions
WHERE is_insert
GROUP BY ALL
