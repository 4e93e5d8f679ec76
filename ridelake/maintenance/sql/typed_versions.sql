-- uses: trip_versions, typed = typed_trips(trips: version_documents)
SELECT trip_versions.*, starttime, endtime, duration, start_station_id, end_station_id
FROM trip_versions
JOIN typed ON typed.tripid = version
