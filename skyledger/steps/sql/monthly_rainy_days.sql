SELECT station_id, year_month, rainy_days FROM monthly_report
