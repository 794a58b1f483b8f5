SELECT station_id, year_month, day(last_day(make_date(year, month, 1)))::INTEGER AS days_in_month
FROM stored_calendar
