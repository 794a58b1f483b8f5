WITH run_starts AS (
    SELECT station_id, year, month, obs_date, temp_med >= 5 AS warm
    FROM history_days
    WHERE temp_med IS NOT NULL
    QUALIFY obs_date + 5 = lead(obs_date, 5) OVER (
        PARTITION BY station_id, year, temp_med >= 5 ORDER BY obs_date
    )
)
SELECT
    station_id, year, season_start,
    min(obs_date) FILTER (NOT warm AND month >= 7 AND obs_date > season_start) AS season_end,
    (season_end - season_start)::INTEGER AS season_days
FROM (SELECT DISTINCT station_id, year FROM history_days)
LEFT JOIN (
    SELECT station_id, year, min(obs_date) AS season_start FROM run_starts WHERE warm GROUP BY ALL
) USING (station_id, year)
LEFT JOIN run_starts USING (station_id, year)
GROUP BY station_id, year, season_start
