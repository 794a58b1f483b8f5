SELECT station_id, year_month, year, month FROM stored_calendar
