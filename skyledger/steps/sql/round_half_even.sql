SELECT station_id, make_date(year, month, day) AS obs_date, temp_avg, temp_med FROM daily_report
