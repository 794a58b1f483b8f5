SELECT 'failed' AS stage, * FROM stored_daily
UNION ALL BY NAME
SELECT 'recovered' AS stage, * FROM daily_report
UNION ALL BY NAME
SELECT 'recovered' AS stage, *
FROM stored_daily ANTI JOIN daily_report USING (station_id, year_month, day)
