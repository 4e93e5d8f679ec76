-- uses: regional_stations
SELECT station_lon AS x, station_lat AS y FROM regional_stations
