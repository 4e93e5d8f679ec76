-- uses: typed_trips
SELECT hour(starttime)::INT AS hour_of_day, count(*) AS num_trips FROM typed_trips GROUP BY ALL
