SELECT count(*) AS num_trips FROM trips
