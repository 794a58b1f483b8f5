SELECT
    station_id,
    count(*) AS n_rows,
    count(*) - count(ts) AS unreadable_times,
    count(ts) - count(DISTINCT ts) AS repeated_times,
    count(*) - count(temp_c) AS missing_temp,
    count(*) - count(rain_day) AS missing_rain_day,
    count(*) - count(rain_month) AS missing_rain_month,
    count(*) - count(lux) AS missing_lux,
    count(*) FILTER (abs(temp_c) > 60 OR rain_day < 0 OR rain_month < 0 OR lux < 0)
        AS implausible_rows,
    station_id IN (SELECT station_id FROM stations) AS registered
FROM parsed
GROUP BY station_id
