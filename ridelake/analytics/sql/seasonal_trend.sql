WITH counted AS (
    SELECT start_station_id AS station_id, date_trunc('week', starttime)::DATE AS week_start, count(*) AS trips
    FROM flat_trips
    WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT station_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM counted
    GROUP BY station_id
)
SELECT
    station_id,
    week_start,
    coalesce(trips, 0) AS num_trips,
    avg(num_trips) OVER (in_order ROWS 3 PRECEDING) AS moving_avg,
    lag(num_trips, 52) OVER in_order AS year_ago_trips,
    num_trips / nullif(year_ago_trips, 0) AS growth
FROM weeks
LEFT JOIN counted USING (station_id, week_start)
WINDOW in_order AS (PARTITION BY station_id ORDER BY week_start)
