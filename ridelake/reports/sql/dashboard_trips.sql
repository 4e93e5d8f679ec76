-- Trips with the labels that the dashboard filters and groups by.
-- uses: trips_with_stations
SELECT
    * REPLACE (coalesce(start_borough, 'Not in NY') AS start_borough, coalesce(end_borough, 'Not in NY') AS end_borough),
    year(starttime)::INT AS start_year,
    dayofweek(starttime)::INT AS week_day,
    hour(starttime)::INT AS hour_of_day
FROM trips_with_stations
WHERE starttime IS NOT NULL
