-- uses: trips_with_stations, trips_with_weather, typed_trips
WITH rides AS (
    SELECT *, coalesce(start_borough, 'Not in NY') AS borough
    FROM trips_with_stations SEMI JOIN typed_trips USING (tripid) WHERE starttime IS NOT NULL
), days AS (
    SELECT starttime::DATE AS day, count(*) AS trips, avg(temp_avg_c) AS degrees
    FROM trips_with_weather SEMI JOIN typed_trips USING (tripid) WHERE starttime IS NOT NULL GROUP BY ALL
)
SELECT 'start_station_boroughs' AS tile, start_station AS label, borough, count(*) AS num_trips FROM rides GROUP BY ALL
UNION ALL SELECT 'end_station_boroughs', end_station, coalesce(end_borough, 'Not in NY'), count(*) FROM rides GROUP BY ALL
UNION ALL SELECT 'weekday_by_borough', dayofweek(starttime)::VARCHAR, borough, count(*) FROM rides GROUP BY ALL
UNION ALL SELECT 'hour_by_borough', hour(starttime)::VARCHAR, borough, count(*) FROM rides GROUP BY ALL
UNION ALL SELECT 'total_trips_in_years', NULL, NULL, coalesce(sum(trips), 0)::BIGINT FROM days
UNION ALL BY NAME
SELECT
    'trips_vs_temperature' AS tile,
    day::VARCHAR AS label,
    trips / max(trips) OVER () AS scaled_trips,
    CASE WHEN abs(max(degrees) OVER ()) > 1e-9 THEN if(abs(degrees) <= 1e-9, 0, degrees / max(degrees) OVER ()) END AS scaled_temp
FROM days
