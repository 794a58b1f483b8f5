SELECT station_id, year_month, rain_total FROM monthly_report
