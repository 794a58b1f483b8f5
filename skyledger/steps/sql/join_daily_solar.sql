SELECT
    station_id, obs_date, temp_min, temp_max, temp_avg, temp_med, solar_radiation,
    hours_by_sum AS sunshine_hours
FROM station_days
