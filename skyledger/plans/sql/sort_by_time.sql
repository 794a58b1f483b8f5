SELECT rank() OVER (ORDER BY ts) AS time_rank, station_id, ts, temp_c, rain_day, rain_month, lux
FROM typed
