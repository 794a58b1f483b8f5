SELECT * FROM stored_rain_monthly
UNION ALL
SELECT station_id, year, month, year_month, rain_total, rainy_days
FROM monthly_report
ANTI JOIN stored_rain_monthly USING (station_id, year_month)
