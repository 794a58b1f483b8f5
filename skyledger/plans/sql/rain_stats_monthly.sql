SELECT station_id, year, month, year_month, rain_total, rainy_days FROM monthly_report
