-- uses: typed_trips, station_positions
SELECT
    tripid,
    starttime,
    start_station_id,
    end_station_id,
    2 * 6371008.8 * asin(sqrt(
        pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
    )) AS distance_m,
    epoch(endtime - starttime) AS seconds,
    distance_m * 3.6 / nullif(seconds, 0) AS speed_kph
FROM typed_trips
JOIN station_positions AS a ON a.id = start_station_id
JOIN station_positions AS b ON b.id = end_station_id
WHERE speed_kph > 25 OR (seconds = 0 AND distance_m > 0)
