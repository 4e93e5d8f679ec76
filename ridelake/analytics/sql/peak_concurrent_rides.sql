-- A peak can only begin at a start or at midnight, so the rides under way are counted at each of those.
WITH rides AS (
    SELECT DISTINCT * FROM flat_trips WHERE endtime > starttime
), pieces AS (
    SELECT starttime, endtime, unnest(range(starttime::DATE::TIMESTAMP, endtime, INTERVAL 1 DAY)) AS midnight FROM rides
), counted AS (
    SELECT midnight, moment, count(*) FILTER (WHERE starttime <= moment AND moment < endtime) AS under_way, count(*) AS num_rides
    FROM (SELECT DISTINCT midnight, greatest(starttime, midnight) AS moment FROM pieces)
    JOIN pieces USING (midnight)
    GROUP BY ALL
)
SELECT midnight::DATE AS ride_day, under_way AS peak_rides, moment AS peak_at, num_rides
FROM counted
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY under_way DESC, moment) = 1
