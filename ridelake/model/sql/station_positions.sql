-- One position per station id, in radians.
-- uses: regional_stations
SELECT station_id AS id, radians(station_lat) AS lat, radians(station_lon) AS lon
FROM regional_stations
WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY station_lat, station_lon) = 1
