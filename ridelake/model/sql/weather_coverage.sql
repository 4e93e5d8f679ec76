SELECT country, min(date_valid_std) AS from_date, max(date_valid_std) AS to_date, count(*) AS num_rows
FROM history_day
GROUP BY ALL
