SELECT station_id, obs_date, hour, lux_mean FROM station_hours
