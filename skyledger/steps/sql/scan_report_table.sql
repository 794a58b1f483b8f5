SELECT * FROM stored_temp_monthly
