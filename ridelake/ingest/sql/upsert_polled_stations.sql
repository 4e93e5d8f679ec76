-- uses: station_sightings, feed_elements
SELECT
    station_id,
    min(fetched_at) OVER (PARTITION BY station_id) AS first_seen,
    fetched_at AS last_seen,
    station_name,
    station_lat,
    station_lon,
    station_capacity,
    NOT EXISTS (
        SELECT 1
        FROM feed_elements
        WHERE feed_type = 'station' AND try_cast(regexp_extract(v ->> '$.station_id', '^-?\d+$') AS BIGINT) = station_id
    ) AS retired
FROM station_sightings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, poll_id DESC, place DESC) = 1
