-- uses: city_days
SELECT * EXCLUDE (num_readings) FROM city_days
