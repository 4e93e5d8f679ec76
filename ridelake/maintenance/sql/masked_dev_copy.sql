-- uses: masked_trips
SELECT riderid, rider_name, dob, gender, payment_type, payment_num, member_type, count(*) AS num_trips
FROM masked_trips
GROUP BY ALL
