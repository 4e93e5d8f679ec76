-- uses: typed_trips, orphan_rows
SELECT tripid, starttime, endtime, start_station_id, end_station_id FROM typed_trips ANTI JOIN orphan_rows USING (tripid)
