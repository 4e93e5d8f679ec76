-- uses: typed_trips
SELECT starttime::DATE::TIMESTAMP AS start_day, count(*) AS num_trips FROM typed_trips GROUP BY ALL
