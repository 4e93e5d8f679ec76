-- uses: trips_with_stations
WITH flows AS (
    SELECT coalesce(start_nhood, 'Not in NY') AS origin, coalesce(end_nhood, 'Not in NY') AS destination, count(*) AS num_trips
    FROM trips_with_stations
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL
    GROUP BY ALL
)
SELECT
    flows.*,
    flows.num_trips / sum(flows.num_trips) OVER (PARTITION BY flows.origin) AS origin_share,
    flows.num_trips - coalesce(back.num_trips, 0) AS net_trips
FROM flows
LEFT JOIN flows AS back ON back.origin = flows.destination AND back.destination = flows.origin
