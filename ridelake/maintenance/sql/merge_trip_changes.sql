-- uses: latest_versions
SELECT tripid, batch_no AS last_batch, starttime, endtime, start_station_id, end_station_id
FROM latest_versions
WHERE is_insert
