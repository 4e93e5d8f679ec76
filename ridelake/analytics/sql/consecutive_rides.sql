-- Each complete ride with where and when the same bike's previous one ended.
WITH rides AS (
    SELECT DISTINCT bikeid, starttime, endtime, start_station_id, end_station_id
    FROM flat_trips
    WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND endtime >= starttime
)
SELECT *, lag(end_station_id) OVER in_order AS left_at, lag(endtime) OVER in_order AS idle_since
FROM rides
WINDOW in_order AS (PARTITION BY bikeid ORDER BY starttime, endtime, start_station_id, end_station_id)
