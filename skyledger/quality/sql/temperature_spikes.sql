SELECT
    station_id, ts, temp_c,
    lag(temp_c) OVER by_time AS previous_temp,
    lead(temp_c) OVER by_time AS next_temp
FROM temp_points
WINDOW by_time AS (PARTITION BY station_id ORDER BY ts)
QUALIFY lag(ts) OVER by_time >= ts - INTERVAL 6 HOUR
    AND lead(ts) OVER by_time <= ts + INTERVAL 6 HOUR
    AND (
        (temp_c - previous_temp > 10 AND temp_c - next_temp > 10)
        OR (previous_temp - temp_c > 10 AND next_temp - temp_c > 10)
    )
