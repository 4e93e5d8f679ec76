-- uses: station_positions, typed_trips
WITH pairs AS (
    SELECT
        a.id AS station_id,
        b.id AS neighbor_id,
        2 * 6371008.8 * asin(sqrt(
            pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)
        )) AS distance_m
    FROM station_positions AS a
    JOIN station_positions AS b ON a.id != b.id
), routes AS (
    SELECT start_station_id AS station_id, end_station_id AS neighbor_id, count(*) AS trips FROM typed_trips GROUP BY ALL
)
SELECT
    station_id,
    row_number() OVER (PARTITION BY station_id ORDER BY round(distance_m, 3), neighbor_id)::INT AS neighbor_rank,
    neighbor_id,
    distance_m,
    coalesce(trips, 0) AS num_trips
FROM pairs
LEFT JOIN routes USING (station_id, neighbor_id)
QUALIFY neighbor_rank <= 3
