SELECT
    station_id, obs_date,
    count(*) OVER last_30 AS n_days,
    avg(temp_avg) OVER last_30 AS temp_avg_30,
    max(temp_max) OVER last_30 AS temp_max_30,
    sum(rain_qty) OVER last_30 AS rain_30,
    (sum(sunshine_hours) OVER last_30)::BIGINT AS sunshine_30
FROM history_days
WINDOW last_30 AS (
    PARTITION BY station_id ORDER BY obs_date
    RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW
)
