SELECT station_id, ts AS hour_ts, temp_c, false AS interpolated
FROM temp_points
WHERE ts = date_trunc('hour', ts)
UNION ALL
SELECT
    station_id, hour_ts,
    temp_c + (next_temp - temp_c)
        * (epoch_us(hour_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)),
    true
FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), next_ts, INTERVAL 1 HOUR)) AS hour_ts
    FROM (
        SELECT *, lead(ts) OVER by_time AS next_ts, lead(temp_c) OVER by_time AS next_temp
        FROM temp_points
        WINDOW by_time AS (PARTITION BY station_id ORDER BY ts)
    )
    WHERE next_ts <= ts + INTERVAL 6 HOUR
)
WHERE hour_ts > ts AND hour_ts < next_ts
