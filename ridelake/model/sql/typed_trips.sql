-- Trip documents as typed columns.
WITH raw AS (
    SELECT tripid, CASE WHEN json_valid(v) THEN v END AS v FROM trips
), fields AS (
    SELECT
        tripid,
        try_cast(regexp_extract(v ->> '$.STARTTIME', '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP) AS starttime,
        try_cast(regexp_extract(v ->> '$.ENDTIME', '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP) AS endtime,
        v
    FROM raw
)
SELECT
    tripid,
    starttime,
    endtime,
    date_diff('minute', starttime, endtime) AS duration,
    if((v -> '$.START_STATION_ID') LIKE '"-%', NULL, try_cast(regexp_extract(v ->> '$.START_STATION_ID', '^-?\d+$') AS BIGINT)) AS start_station_id,
    if((v -> '$.END_STATION_ID') LIKE '"-%', NULL, try_cast(regexp_extract(v ->> '$.END_STATION_ID', '^-?\d+$') AS BIGINT)) AS end_station_id,
    if(json_type(v, '$.BIKE.BIKEID') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.BIKE.BIKEID') AS bikeid,
    if(json_type(v, '$.BIKE.BIKE_TYPE') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.BIKE.BIKE_TYPE') AS bike_type,
    if((v -> '$.RIDER.RIDERID') LIKE '"-%', NULL, try_cast(regexp_extract(v ->> '$.RIDER.RIDERID', '^-?\d+$') AS BIGINT)) AS riderid,
    (if(json_type(v, '$.RIDER.FIRST_NAME') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.FIRST_NAME'))
        || ' ' || (if(json_type(v, '$.RIDER.LAST_NAME') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.LAST_NAME')) AS rider_name,
    try_strptime(regexp_extract(v ->> '$.RIDER.DOB', '^\d{4}/\d\d/\d\d$'), '%Y/%m/%d')::DATE AS dob,
    if(json_type(v, '$.RIDER.GENDER') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.GENDER') AS gender,
    if(json_type(v, '$.RIDER.MEMBER_TYPE') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.MEMBER_TYPE') AS member_type,
    if(json_type(v, '$.RIDER.PAYMENT.TYPE') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.PAYMENT.TYPE') AS payment,
    coalesce(if(json_type(v, '$.RIDER.PAYMENT.CC_TYPE') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.PAYMENT.CC_TYPE'),
        if(json_type(v, '$.RIDER.PAYMENT.PHONE_TYPE') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.PAYMENT.PHONE_TYPE')) AS payment_type,
    coalesce(if(json_type(v, '$.RIDER.PAYMENT.PHONE_NUM') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.PAYMENT.PHONE_NUM'),
        if(json_type(v, '$.RIDER.PAYMENT.CC_NUM') IN ('OBJECT', 'ARRAY'), NULL, v ->> '$.RIDER.PAYMENT.CC_NUM')) AS payment_num
FROM fields
