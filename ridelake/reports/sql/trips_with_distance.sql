-- uses: trips_with_stations
SELECT
    *,
    2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(end_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2)
    )) AS kilometres
FROM trips_with_stations
