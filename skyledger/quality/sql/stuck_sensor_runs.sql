SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_points, temp_c
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY station_id ORDER BY ts)
            - row_number() OVER (PARTITION BY station_id, temp_c ORDER BY ts) AS run
    FROM temp_points
)
GROUP BY station_id, temp_c, run
HAVING n_points >= 4 AND run_end >= run_start + INTERVAL 12 HOUR
