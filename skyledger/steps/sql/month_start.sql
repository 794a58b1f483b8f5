SELECT station_id, year_month, make_date(year, month, 1)::TIMESTAMP AS month_start
FROM stored_calendar
