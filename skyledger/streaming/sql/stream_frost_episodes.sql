WITH frost AS (
    SELECT
        station_id, ts,
        count(*) AS n,
        min(temp_c) AS temp_c,
        ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 4 HOUR AS after_gap
    FROM typed
    WHERE temp_c < 0 AND received_at BETWEEN ts - INTERVAL 24 HOUR AND ts + INTERVAL 24 HOUR
    GROUP BY station_id, ts
)
SELECT
    station_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    sum(n)::BIGINT AS n_readings,
    min(temp_c) AS temp_min
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY station_id ORDER BY ts) AS episode
    FROM frost
)
GROUP BY station_id, episode
