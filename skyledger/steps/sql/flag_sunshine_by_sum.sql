SELECT station_id, obs_date, hour, sunny_by_sum FROM station_hours
