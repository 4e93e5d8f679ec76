-- Every original trip and every change, numbered so that of two versions of a trip the greater is the later.
SELECT row_number() OVER (ORDER BY tripid, batch_no NULLS FIRST, is_insert, change_id) AS version, *
FROM (
    SELECT tripid, v, NULL::BIGINT AS batch_no, true AS is_insert, NULL::BIGINT AS change_id FROM trips
    UNION
    SELECT tripid, v, batch_no, change_kind = 'INSERT', change_id FROM trip_changes WHERE change_kind IN ('INSERT', 'DELETE')
)
