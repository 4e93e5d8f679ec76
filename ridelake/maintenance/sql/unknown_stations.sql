-- uses: trips_with_stations, regional_stations, feed_elements, station_sightings
WITH unnamed AS (
    SELECT start_station_id AS id FROM trips_with_stations WHERE start_station IS NULL
    UNION
    SELECT end_station_id FROM trips_with_stations WHERE end_station IS NULL
), listed AS (
    SELECT try_cast(regexp_extract(v ->> '$.station_id', '^-?\d+$') AS BIGINT) FROM feed_elements
    WHERE feed_type = 'station'
)
SELECT
    id AS station_id,
    CASE
        WHEN id IN (SELECT station_id FROM regional_stations) THEN 'no_name'
        WHEN id IN (FROM listed) THEN 'no_region'
        WHEN id IN (SELECT station_id FROM station_sightings) THEN 'retired'
        ELSE 'never_listed'
    END AS reason,
    count(*) FILTER (WHERE start_station_id = id) AS departures,
    count(*) FILTER (WHERE end_station_id = id) AS arrivals,
    min(starttime) AS first_trip,
    max(starttime) AS last_trip
FROM unnamed
JOIN typed_trips ON id IN (start_station_id, end_station_id)
GROUP BY id
