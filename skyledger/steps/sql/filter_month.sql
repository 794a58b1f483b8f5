SELECT station_id, ts, temp_c, rain_day, rain_month, lux FROM typed WHERE year_month = 202402
