-- uses: typed_trips, regional_stations
WITH known AS (
    SELECT station_id FROM regional_stations WHERE station_id IS NOT NULL
), checked AS (
    SELECT
        tripid,
        [
            json_type(CASE WHEN json_valid(v) THEN v END) IS DISTINCT FROM 'OBJECT',
            starttime IS NULL,
            endtime IS NULL,
            endtime < starttime,
            start_station_id IS NULL OR end_station_id IS NULL,
            (start_station_id IS NOT NULL AND start_station_id NOT IN (FROM known))
                OR (end_station_id IS NOT NULL AND end_station_id NOT IN (FROM known)),
            bikeid IS NULL,
            riderid IS NULL
        ] AS failed
    FROM typed_trips
    JOIN trips USING (tripid)
), rules (place, rule_name) AS (
    VALUES (1, 'not_object'), (2, 'bad_start'), (3, 'bad_end'), (4, 'ends_before_start'), (5, 'no_station_id'),
        (6, 'unknown_station'), (7, 'no_bike'), (8, 'no_rider'), (9, 'any')
)
SELECT rule_name, count(tripid) AS failed_trips, min(tripid) AS first_tripid, (SELECT count(*) FROM trips) AS checked_trips
FROM rules
LEFT JOIN checked ON list_append(failed, list_contains(failed, true))[place]
GROUP BY rule_name
