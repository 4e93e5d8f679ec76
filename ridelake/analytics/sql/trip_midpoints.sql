-- uses: trips_with_stations
SELECT start_nhood, end_nhood, (start_lon + end_lon) / 2 AS x, (start_lat + end_lat) / 2 AS y
FROM trips_with_stations
WHERE x IS NOT NULL AND y IS NOT NULL
