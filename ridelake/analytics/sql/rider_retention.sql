WITH cohorts AS (
    SELECT riderid, date_trunc('month', min(starttime))::DATE AS cohort_month FROM flat_trips GROUP BY ALL
), sized AS (
    SELECT *, count(riderid) OVER (PARTITION BY cohort_month) AS cohort_riders FROM cohorts
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, starttime)::INT AS months_since,
    count(*) AS num_trips,
    count(DISTINCT riderid) AS active_riders,
    cohort_riders,
    active_riders / cohort_riders AS retention
FROM flat_trips
JOIN sized USING (riderid)
WHERE starttime IS NOT NULL
GROUP BY cohort_month, months_since, cohort_riders
