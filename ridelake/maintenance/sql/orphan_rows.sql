-- uses: trips_with_stations
SELECT tripid FROM trips_with_stations WHERE start_station IS NULL OR end_station IS NULL
