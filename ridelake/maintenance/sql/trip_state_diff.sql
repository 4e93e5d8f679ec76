-- Documents are compared by their sorted lists of paths and values.
-- uses: typed_versions, latest_versions
WITH sides AS (
    SELECT *, 'DELETE' AS change_kind FROM typed_versions WHERE batch_no IS NULL
    UNION ALL
    SELECT *, 'INSERT' FROM latest_versions WHERE is_insert
), contents AS (
    SELECT version, list_sort(list([node.fullkey, node.type, node.atom::VARCHAR]))::VARCHAR AS content
    FROM (SELECT version, CASE WHEN json_valid(v) THEN v END AS v FROM typed_versions) AS valid, json_tree(valid.v) AS node
    GROUP BY version
)
SELECT
    tripid, change_kind, count(*) OVER (PARTITION BY tripid) = 2 AS is_update,
    starttime, endtime, start_station_id, end_station_id
FROM sides
LEFT JOIN contents USING (version)
QUALIFY count(*) OVER (PARTITION BY tripid, coalesce(content, v)) = 1
