-- uses: dashboard_trips
SELECT
    start_year,
    start_borough AS borough,
    week_day,
    hour_of_day,
    count(*) AS num_trips,
    count(*) FILTER (WHERE bike_type = 'ebike') AS ebike_trips,
    count(DISTINCT bikeid) AS num_bikes,
    avg(duration) AS avg_duration_mins
FROM dashboard_trips
GROUP BY CUBE (start_year, start_borough, week_day, hour_of_day)
HAVING count(*) > 0
