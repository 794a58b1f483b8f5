SELECT station_id, obs_date, rain_qty, year, month, year_month FROM station_days
