SELECT
    station_id, ts, year, month, year_month, day, hour,
    temp_c, rain_day, rain_month, lux, received_at
FROM typed
