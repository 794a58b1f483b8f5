SELECT station_id, obs_date, rain_qty FROM station_days
