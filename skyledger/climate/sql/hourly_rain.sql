SELECT
    station_id,
    ts::DATE AS obs_date,
    hour(ts)::INTEGER AS hour,
    sum(rain) AS rain_mm,
    count(*) FILTER (was_reset) AS n_resets
FROM rain_points
GROUP BY ALL
