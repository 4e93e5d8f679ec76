-- Typed trips as a role without access to personal data sees them.
-- uses: typed_trips
SELECT * REPLACE (
    -999999::BIGINT AS riderid,
    '**masked**' AS rider_name,
    date_trunc('month', dob)::DATE AS dob,
    '**masked**' AS gender,
    '**masked**' AS payment_type,
    '**masked**' AS payment_num
)
FROM typed_trips
