WITH calendar AS (
    SELECT postal_code, country, unnest(range(min(date_valid_std), max(date_valid_std), INTERVAL 1 DAY))::DATE AS day
    FROM history_day
    GROUP BY postal_code, country
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY postal_code, country ORDER BY day)::INT AS run
    FROM (FROM calendar EXCEPT SELECT postal_code, country, date_valid_std FROM history_day)
)
SELECT postal_code, country, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY postal_code, country, run
