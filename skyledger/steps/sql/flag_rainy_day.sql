SELECT station_id, obs_date, rain_qty, rainy_day FROM day_classes
