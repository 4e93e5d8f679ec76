WITH rides AS (
    SELECT DISTINCT * FROM flat_trips
), moves AS (
    SELECT start_station_id AS station_id, starttime AS moment, -1 AS step FROM rides
    UNION ALL
    SELECT end_station_id, endtime, 1 FROM rides
), balances AS (
    SELECT *, sum(step) OVER (PARTITION BY station_id, moment::DATE ORDER BY moment) AS balance
    FROM moves
    WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT
    station_id,
    moment::DATE AS balance_day,
    count(*) FILTER (WHERE step < 0) AS departures,
    count(*) FILTER (WHERE step > 0) AS arrivals,
    sum(step)::BIGINT AS net_flow,
    least(min(balance), 0)::BIGINT AS min_balance,
    greatest(max(balance), 0)::BIGINT AS max_balance
FROM balances
GROUP BY ALL
