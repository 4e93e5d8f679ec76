-- uses: typed_trips
SELECT dayofweek(starttime)::INT AS week_day, count(*) AS num_trips FROM typed_trips GROUP BY ALL
