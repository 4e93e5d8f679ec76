-- Each station with a readable id on each fetched page.
WITH pages AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.response.data.stations[*]') AS listed
    FROM station_polls
), elements AS (
    SELECT fetched_at, poll_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS v FROM pages
)
SELECT
    fetched_at,
    poll_id,
    place,
    try_cast(regexp_extract(v ->> '$.station_id', '^-?\d+$') AS BIGINT) AS station_id,
    v ->> '$.name' AS station_name,
    try_cast(v ->> '$.lat' AS DOUBLE) AS station_lat,
    try_cast(v ->> '$.lon' AS DOUBLE) AS station_lon,
    try_cast(regexp_extract(v ->> '$.capacity', '^-?\d+$') AS BIGINT) AS station_capacity
FROM elements
WHERE station_id IS NOT NULL
