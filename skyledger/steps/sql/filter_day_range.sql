SELECT station_id, year_month, day, days_in_month
FROM station_days
JOIN stored_calendar USING (station_id, year_month)
WHERE day BETWEEN 1 AND days_in_month
