-- The listed stations that have a known region.
-- uses: feed_elements
WITH keyed AS (
    SELECT *, try_cast(regexp_extract(v ->> '$.region_id', '^-?\d+$') AS BIGINT) AS region_id FROM feed_elements
)
SELECT
    try_cast(regexp_extract(station.v ->> '$.station_id', '^-?\d+$') AS BIGINT) AS station_id,
    station.v ->> '$.name' AS station_name,
    try_cast(station.v ->> '$.lat' AS DOUBLE) AS station_lat,
    try_cast(station.v ->> '$.lon' AS DOUBLE) AS station_lon,
    station.v ->> '$.station_type' AS station_type,
    try_cast(regexp_extract(station.v ->> '$.capacity', '^-?\d+$') AS BIGINT) AS station_capacity,
    CASE WHEN json_type(station.v, '$.rental_methods') = 'ARRAY'
        THEN coalesce(array_to_string(station.v ->> '$.rental_methods[*]', ','), '')
    END AS rental_methods,
    area.v ->> '$.name' AS region_name
FROM keyed AS station
JOIN keyed AS area USING (region_id)
WHERE station.feed_type = 'station' AND area.feed_type = 'region'
