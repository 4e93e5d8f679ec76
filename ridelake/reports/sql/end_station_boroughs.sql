-- uses: dashboard_trips
SELECT end_station, end_borough AS borough, count(*) AS num_trips
FROM dashboard_trips
WHERE start_year IN (2020, 2021)
GROUP BY ALL
