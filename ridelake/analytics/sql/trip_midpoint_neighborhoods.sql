-- uses: crossed = points_in_neighborhoods(points: trip_midpoints)
SELECT
    borough_name,
    nhood_name,
    count(*) AS num_trips,
    count(*) FILTER (WHERE nhood_name IS DISTINCT FROM start_nhood AND nhood_name IS DISTINCT FROM end_nhood) AS through_trips
FROM trip_midpoints
LEFT JOIN crossed USING (x, y)
GROUP BY ALL
