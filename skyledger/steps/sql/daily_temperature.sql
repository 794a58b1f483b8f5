SELECT station_id, obs_date, temp_min, temp_max, temp_avg, temp_med FROM station_days
