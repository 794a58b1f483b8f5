SELECT station_id, year, month, year_month, sunshine_hours FROM monthly_report
