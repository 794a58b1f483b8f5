WITH measure_points AS (
    SELECT station_id, obs_date, ts, 'temp' AS measure, temp_c AS value FROM temp_points
    UNION ALL
    SELECT station_id, obs_date, ts, 'light', max(lux) FROM typed WHERE lux IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT
        *,
        (epoch_us(least(
            lead(ts) OVER (PARTITION BY station_id, measure ORDER BY ts),
            ts + INTERVAL 3 HOUR,
            obs_date + INTERVAL 1 DAY
        )) - epoch_us(ts)) / 3.6e9 AS hours
    FROM measure_points
)
SELECT
    station_id, obs_date,
    coalesce(sum(hours) FILTER (measure = 'temp'), 0) AS temp_hours,
    coalesce(sum(hours) FILTER (measure = 'light'), 0) AS light_hours,
    sum(value * hours) FILTER (measure = 'temp') / temp_hours AS temp_avg,
    sum(value * 0.0079 * hours) FILTER (measure = 'light') AS energy_wh_m2
FROM held
GROUP BY station_id, obs_date
