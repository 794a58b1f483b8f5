SELECT
    station_id, obs_date, hour, n_values, lux_sum, lux_mean,
    lux_mean * 0.0079 AS irradiance,
    sunny_by_sum, sunny_by_mean
FROM station_hours
