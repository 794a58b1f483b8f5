SELECT
    station_id,
    printf('%04d', year) AS year,
    strftime(ts, '%m') AS month,
    strftime(ts, '%d') AS day,
    strftime(ts, '%H') AS hour,
    temp_c, rain_day, lux
FROM typed
