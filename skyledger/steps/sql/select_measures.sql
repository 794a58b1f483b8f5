SELECT station_id, year, month, year_month, day, rain_day, rain_month FROM typed
