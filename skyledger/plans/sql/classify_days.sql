SELECT station_id, obs_date, tmax_class, tmin_class, vegetation_day, rainy_day FROM day_classes
