SELECT station_id, obs_date, temp_min, tmin_class FROM day_classes
