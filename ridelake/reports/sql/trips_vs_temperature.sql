-- uses: trips_with_weather
WITH periods AS (
    SELECT grain, date_trunc(grain, starttime)::TIMESTAMP AS bucket, count(*) AS trips, avg(temp_avg_c) AS degrees
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM trips_with_weather)
    WHERE year(starttime) IN (2020, 2021)
    GROUP BY ALL
), peaks AS (
    SELECT grain, max(trips) AS most_trips, max(degrees) AS warmest FROM periods GROUP BY ALL
)
SELECT
    grain,
    bucket,
    trips / most_trips AS num_trips,
    CASE WHEN abs(warmest) > 1e-9 THEN if(abs(degrees) <= 1e-9, 0, degrees / warmest) END AS avg_temp
FROM periods
JOIN peaks USING (grain)
