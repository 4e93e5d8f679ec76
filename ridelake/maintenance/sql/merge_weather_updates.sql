SELECT history_day.*, NULL::BIGINT AS update_id
FROM history_day
ANTI JOIN weather_updates USING (postal_code, country, date_valid_std)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at)
FROM weather_updates
QUALIFY row_number() OVER (PARTITION BY postal_code, country, date_valid_std ORDER BY published_at DESC, update_id DESC) = 1
