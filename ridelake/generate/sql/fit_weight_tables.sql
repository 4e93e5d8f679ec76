WITH observed AS (
    SELECT *, date_trunc('week', starttime)::DATE AS wk, isodow(starttime) - 1 AS dow, hour(starttime) AS hod
    FROM flat_trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND payment_type != '' AND endtime >= starttime
), buckets (weight_table, bucket, given, numbers, duration, trips) AS (
    SELECT 'wk', wk::VARCHAR, 0, [0], NULL, count(*) FROM observed GROUP BY wk
    UNION ALL
    SELECT 'dow', dow::VARCHAR, 0, [dow], NULL, count(*) FROM observed GROUP BY dow
    UNION ALL
    SELECT 'hod', dow || '|' || hod, dow, [hod], NULL, count(*) FROM observed GROUP BY dow, hod
    UNION ALL
    SELECT 'payment', payment_type, 0, [0], NULL, count(*) FROM observed GROUP BY payment_type
    UNION ALL
    SELECT
        'route', start_station_id || '|' || end_station_id, 0, [start_station_id, end_station_id],
        round(avg(epoch(endtime - starttime)) / 60)::BIGINT, count(*)
    FROM observed
    GROUP BY start_station_id, end_station_id
)
SELECT
    weight_table,
    bucket,
    duration,
    1000 * trips / sum(trips) OVER distribution AS weight,
    1000 * sum(trips) OVER (distribution ORDER BY numbers, bucket) / sum(trips) OVER distribution AS cum_weight
FROM buckets
WINDOW distribution AS (PARTITION BY weight_table, given)
