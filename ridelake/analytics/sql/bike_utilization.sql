-- uses: consecutive_rides
SELECT
    bikeid,
    count(*) AS num_rides,
    count(DISTINCT starttime::DATE) AS active_days,
    sum(epoch_us(endtime - starttime) // 1000000) / 3600 AS ride_hours,
    max(epoch_us(starttime - idle_since) // 1000000) FILTER (WHERE starttime >= idle_since) / 3600 AS longest_idle_hours
FROM consecutive_rides
GROUP BY bikeid
