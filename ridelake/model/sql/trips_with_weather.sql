-- uses: trips_with_stations, daily_weather
SELECT trips_with_stations.*, temp_avg_c, temp_avg_f, wind_dir, wind_speed_mph, wind_speed_kph
FROM trips_with_stations
LEFT JOIN daily_weather ON observation_date = starttime::DATE
