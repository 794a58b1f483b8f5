SELECT station_id, obs_date, solar_radiation, hours_by_sum AS sunshine_hours FROM station_days
