SELECT station_id, obs_date, hour, sunny_by_mean FROM station_hours
