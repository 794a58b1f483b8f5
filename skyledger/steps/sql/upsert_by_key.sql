SELECT station_id, year, month, year_month, rain_total, rainy_days FROM monthly_report
UNION ALL
SELECT * FROM stored_rain_monthly ANTI JOIN monthly_report USING (station_id, year_month)
