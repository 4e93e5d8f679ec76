-- uses: typed_trips
SELECT DISTINCT year(starttime)::INT AS start_year FROM typed_trips
