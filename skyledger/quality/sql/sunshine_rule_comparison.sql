SELECT
    station_id, year_month,
    count(*) AS measured_hours,
    sum(n_values) / count(*) AS values_per_hour,
    sum(sunny_by_sum)::BIGINT AS hours_by_sum,
    sum(sunny_by_mean)::BIGINT AS hours_by_mean,
    hours_by_sum - hours_by_mean AS overcount
FROM station_hours
WHERE n_values > 0
GROUP BY station_id, year_month
