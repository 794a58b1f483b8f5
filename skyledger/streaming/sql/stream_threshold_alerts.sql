WITH records AS (
    SELECT station_id, observed.year_month, max(earlier.temp_max) AS record_high
    FROM (SELECT DISTINCT station_id, year, month, year_month FROM typed) AS observed
    JOIN history_temp AS earlier USING (station_id, month)
    WHERE earlier.year < observed.year
    GROUP BY ALL
)
SELECT station_id, obs_date, alert, min(ts) AS first_ts, count(*) AS n_readings
FROM (
    SELECT
        station_id, obs_date, ts,
        unnest(['frost', 'hot', 'desert', 'rain', 'record']) AS alert,
        unnest([temp_c < 0, temp_c >= 30, temp_c >= 35, rain_day > 0, temp_c > record_high])
            AS triggered
    FROM typed
    LEFT JOIN records USING (station_id, year_month)
)
WHERE triggered
GROUP BY ALL
