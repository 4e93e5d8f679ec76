SELECT
    lower(trim(member_type, ' ')) AS member_type,
    (floor((year(starttime) - year(dob)) / 10) * 10)::INT AS age_decade,
    count(*) AS num_trips,
    count(DISTINCT riderid) AS num_riders,
    count(*) FILTER (WHERE payment_type LIKE 'a%') AS phone_trips,
    num_trips - phone_trips AS card_trips,
    count(*) FILTER (WHERE bike_type = 'ebike') AS ebike_trips,
    median(epoch(endtime - starttime)) FILTER (WHERE endtime >= starttime) AS median_seconds
FROM flat_trips
GROUP BY 1, 2
