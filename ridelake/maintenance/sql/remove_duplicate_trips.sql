-- uses: typed_trips
SELECT min(tripid) AS tripid, bikeid, starttime, start_station_id, count(*) AS num_copies
FROM typed_trips
GROUP BY bikeid, starttime, start_station_id, if(bikeid IS NULL OR starttime IS NULL OR start_station_id IS NULL, typed_trips.tripid, 0)
