SELECT DISTINCT station_id, year_month
FROM typed
ANTI JOIN stored_calendar USING (station_id, year_month)
