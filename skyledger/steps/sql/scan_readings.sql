SELECT station_id, ts, temp_c, rain_day, rain_month, lux, received_at FROM typed
