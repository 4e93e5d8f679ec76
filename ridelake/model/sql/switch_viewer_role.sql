-- uses: typed_trips, trips_with_stations, trips_with_weather
WITH switches (switch_no, viewer_role) AS (
    VALUES (1, 'DEV'), (2, 'DBA'), (3, NULL), (4, 'ANALYST')
), names AS (
    SELECT unnest(['typed_trips', 'trips_with_stations', 'trips_with_weather', 'app_trips']) AS view_name
), clear AS (
    SELECT 'typed_trips' AS view_name, payment_num, dob FROM typed_trips
    UNION ALL SELECT 'trips_with_stations', payment_num, dob FROM trips_with_stations
    UNION ALL SELECT 'trips_with_weather', payment_num, dob FROM trips_with_weather
    UNION ALL SELECT 'app_trips', payment_num, dob FROM trips_with_weather WHERE payment_type = 'pebbleos'
), shown AS (
    SELECT true AS trusted, * FROM clear
    UNION ALL SELECT false, view_name, '**masked**', date_trunc('month', dob)::DATE FROM clear WHERE view_name != 'app_trips'
)
SELECT
    switch_no,
    names.view_name,
    viewer_role,
    count(trusted) AS num_rows,
    count(*) FILTER (WHERE payment_num = '**masked**') AS masked_rows,
    count(DISTINCT payment_num) AS distinct_payment_nums,
    count(DISTINCT dob) AS distinct_dobs
FROM switches
CROSS JOIN names
LEFT JOIN shown ON shown.view_name = names.view_name AND trusted = coalesce(viewer_role IN ('DBA', 'ANALYST'), false)
GROUP BY ALL
