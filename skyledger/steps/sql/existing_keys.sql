SELECT DISTINCT station_id, year_month
FROM typed
SEMI JOIN stored_calendar USING (station_id, year_month)
