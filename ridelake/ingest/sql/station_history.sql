-- uses: station_sightings
WITH states AS (
    SELECT *, (station_name, station_lat, station_lon, station_capacity) AS state
    FROM station_sightings
    QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY poll_id DESC, place DESC) = 1
), changed AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY fetched_at)
)
SELECT
    station_id,
    row_number() OVER in_order::INT AS version_no,
    station_name,
    station_lat,
    station_lon,
    station_capacity,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to
FROM changed
WINDOW in_order AS (PARTITION BY station_id ORDER BY fetched_at)
