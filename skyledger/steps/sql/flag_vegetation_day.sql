SELECT station_id, obs_date, temp_med, vegetation_day FROM day_classes
