SELECT *
FROM daily_report
ANTI JOIN stored_daily USING (station_id, year_month, day)
WHERE year_month < 202403
