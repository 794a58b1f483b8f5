SELECT station_id, year_month, sunshine_hours FROM monthly_report
