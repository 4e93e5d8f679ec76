WITH RECURSIVE nodes (tripid, json_path, node) AS (
    SELECT tripid, '$', CASE WHEN json_valid(v) THEN v::JSON END FROM trips
    UNION ALL
    SELECT tripid, json_path || '.' || member, json_extract(node, '/' || replace(replace(member, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(node)) AS member FROM nodes)
)
SELECT
    json_path,
    CASE
        WHEN node IS NULL THEN 'unreadable'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
        ELSE 'number'
    END AS json_type,
    count(DISTINCT tripid) AS num_docs,
    min(tripid) AS first_tripid
FROM nodes
GROUP BY ALL
