-- uses: station_daily_balance, station_history
SELECT
    days.station_id,
    count(*) AS active_days,
    max(swing) AS largest_swing,
    count(*) FILTER (WHERE swing > station_capacity) AS days_over_capacity,
    max(swing / nullif(station_capacity, 0)) AS peak_share_of_docks
FROM (SELECT *, max_balance - min_balance AS swing FROM station_daily_balance) AS days
LEFT JOIN station_history AS versions
    ON versions.station_id = days.station_id
    AND valid_from <= balance_day
    AND balance_day < coalesce(valid_to, 'infinity')
GROUP BY ALL
