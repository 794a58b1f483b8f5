SELECT station_id, year, month, year_month, days_in_month FROM monthly_report
UNION ALL
SELECT * FROM stored_calendar ANTI JOIN typed USING (station_id, year_month)
