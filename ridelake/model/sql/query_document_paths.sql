WITH found AS (
    SELECT tripid, json_path, CASE WHEN json_valid(v) THEN v END -> ('$.' || json_path) AS value
    FROM trips,
        unnest(['START_STATION_ID', 'BIKE.BIKE_TYPE', 'RIDER.MEMBER_TYPE', 'RIDER.PAYMENT.PHONE_TYPE', 'APP.VERSION'])
            AS paths (json_path)
)
SELECT
    json_path,
    CASE
        WHEN json_path = 'START_STATION_ID' AND value LIKE '"-%' THEN NULL
        WHEN json_path = 'START_STATION_ID' THEN try_cast(regexp_extract(value ->> '$', '^-?\d+$') AS BIGINT)::VARCHAR
        WHEN json_type(value) NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$'
    END AS path_value,
    count(*) AS num_trips,
    min(tripid) AS first_tripid
FROM found
GROUP BY ALL
