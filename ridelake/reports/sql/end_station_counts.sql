-- uses: typed_trips
SELECT end_station_id, count(*) AS num_trips FROM typed_trips GROUP BY ALL
