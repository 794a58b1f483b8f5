SELECT station_id, year_month, temp_min, temp_max, temp_avg, temp_med
FROM monthly_report
WHERE temp_min IS NOT NULL
