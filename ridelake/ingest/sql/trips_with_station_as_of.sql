-- uses: typed_trips, station_history
SELECT tripid, starttime, start_station_id, version_no, station_name, station_capacity
FROM typed_trips
LEFT JOIN station_history
    ON station_id = start_station_id AND starttime >= valid_from AND starttime < coalesce(valid_to, 'infinity')
