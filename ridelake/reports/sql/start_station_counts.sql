-- uses: typed_trips
SELECT start_station_id, count(*) AS num_trips FROM typed_trips GROUP BY ALL
