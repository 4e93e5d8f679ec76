-- uses: typed_trips, build_stations
WITH places AS (
    SELECT station_id, station_name, region_name, borough_name, nhood_name, station_lat, station_lon FROM build_stations
)
SELECT
    tripid, starttime, endtime, duration,
    start_station_id, origin.* EXCLUDE (id),
    end_station_id, destination.* EXCLUDE (id),
    typed_trips.* EXCLUDE (tripid, starttime, endtime, duration, start_station_id, end_station_id, riderid, rider_name)
FROM typed_trips
LEFT JOIN places AS origin (id, start_station, start_region, start_borough, start_nhood, start_lat, start_lon)
    ON origin.id = start_station_id
LEFT JOIN places AS destination (id, end_station, end_region, end_borough, end_nhood, end_lat, end_lon)
    ON destination.id = end_station_id
