-- uses: typed_versions, latest_versions
WITH just_before AS (
    SELECT *
    FROM typed_versions
    WHERE (batch_no IS NULL OR batch_no <= 59)
        AND tripid IN (SELECT tripid FROM latest_versions WHERE batch_no = 60 AND NOT is_insert)
    QUALIFY version = max(version) OVER (PARTITION BY tripid)
)
SELECT tripid, restored, starttime, endtime, start_station_id, end_station_id
FROM (SELECT *, false AS restored FROM latest_versions UNION ALL SELECT *, true FROM just_before)
WHERE is_insert
