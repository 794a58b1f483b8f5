SELECT DISTINCT station_id, year_month FROM typed
