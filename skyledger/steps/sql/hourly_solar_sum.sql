SELECT station_id, obs_date, hour, lux_sum FROM station_hours
