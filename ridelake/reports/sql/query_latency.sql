SELECT
    user_name,
    query_tag,
    count(*) AS num_queries,
    sum(elapsed_ms)::BIGINT AS total_ms,
    max(elapsed_ms) AS max_ms,
    last(query_id ORDER BY elapsed_ms, query_id) AS slowest_query_id,
    median(elapsed_ms) AS median_ms
FROM query_log
WHERE elapsed_ms IS NOT NULL
GROUP BY ALL
