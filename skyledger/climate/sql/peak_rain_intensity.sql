SELECT *
FROM (
    SELECT
        station_id,
        year(ts)::INTEGER AS year,
        window_hours,
        round(sum(rain) OVER (
            PARTITION BY station_id, window_hours ORDER BY epoch_us(ts)
            RANGE BETWEEN window_hours * 3600000000 - 1 PRECEDING AND CURRENT ROW
        ), 6) AS rain_mm,
        ts AS window_end
    FROM (SELECT *, unnest([1, 6, 24]) AS window_hours FROM rain_points)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, year, window_hours ORDER BY rain_mm DESC, window_end
)
