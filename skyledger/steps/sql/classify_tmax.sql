SELECT station_id, obs_date, temp_max, tmax_class FROM day_classes
