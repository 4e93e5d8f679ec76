-- The city's weather per day, with the number of readings behind it.
WITH readings AS (
    SELECT
        date_valid_std,
        doy_std,
        list_transform(
            [min_temperature_air_2m_f, max_temperature_air_2m_f, avg_temperature_air_2m_f], lambda x: if(isfinite(x), x, NULL)
        ) AS f,
        list_transform(f, lambda x: trunc(((x - 32) * 5 / 9)::DECIMAL(28, 10), 2)::DOUBLE) AS c,
        list_transform([tot_precipitation_in, tot_snowfall_in, tot_snowdepth_in], lambda x: if(isfinite(x), x, NULL)) AS inches,
        list_transform([avg_wind_direction_100m_deg, avg_wind_speed_100m_mph], lambda x: if(isfinite(x), x, NULL)) AS wind
    FROM history_day
    WHERE postal_code IN ('10257', '10060', '10128', '07307', '10456')
), means AS (
    SELECT
        date_valid_std AS observation_date,
        doy_std AS day_of_year,
        avg(f[1]) AS temp_min_f, avg(f[2]) AS temp_max_f, avg(f[3]) AS temp_avg_f,
        avg(c[1]) AS temp_min_c, avg(c[2]) AS temp_max_c, avg(c[3]) AS temp_avg_c,
        avg(inches[1]) AS tot_precip_in, avg(inches[2]) AS tot_snowfall_in, avg(inches[3]) AS tot_snowdepth_in,
        avg(wind[1]) AS wind_dir, avg(wind[2]) AS wind_speed_mph,
        wind_speed_mph * 1.61 AS wind_speed_kph,
        tot_precip_in * 25.4 AS tot_precip_mm,
        tot_snowfall_in * 25.4 AS tot_snowfall_mm,
        tot_snowdepth_in * 25.4 AS tot_snowdepth_mm,
        count(*) AS num_readings
    FROM readings
    GROUP BY date_valid_std, doy_std
)
SELECT
    'New York' AS state,
    observation_date,
    day_of_year,
    if(abs(COLUMNS('_(f|c|in|dir|mph)$')) <= 1e-9, 0, COLUMNS('_(f|c|in|dir|mph)$')),
    trunc(COLUMNS('_(kph|mm)$')::DECIMAL(28, 10), 1)::DOUBLE,
    num_readings
FROM means
