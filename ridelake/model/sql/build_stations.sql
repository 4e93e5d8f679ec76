-- uses: regional_stations, placed = points_in_neighborhoods(points: station_points)
SELECT regional_stations.*, nhood_name, borough_name
FROM regional_stations
LEFT JOIN placed ON x = station_lon AND y = station_lat
