SELECT
    station_id, year, month, year_month,
    count(*) AS n_readings,
    count(DISTINCT day) AS observed_days,
    count(temp_c) AS n_temp_c,
    count(rain_day) AS n_rain_day,
    count(rain_month) AS n_rain_month,
    count(lux) AS n_lux,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    max(received_at) AS last_received_at
FROM typed
GROUP BY ALL
