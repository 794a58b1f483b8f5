SELECT
    station_id,
    month(obs_date)::INTEGER AS month,
    hour,
    count(*) AS n_days,
    avg(temp_mean) AS temp_avg,
    stddev_samp(temp_mean) AS temp_stddev,
    avg(sunny_by_mean) FILTER (n_values > 0) AS sunshine_share
FROM station_hours
GROUP BY ALL
