SELECT * EXCLUDE (days_in_month, rain_total, rainy_days, sunshine_hours) FROM monthly_report
