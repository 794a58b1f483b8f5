SELECT
    station_id, kind,
    min(obs_date) AS start_date,
    max(obs_date) AS end_date,
    count(*) AS n_days,
    if(kind = 'ice', min(value), max(value)) AS peak
FROM (
    SELECT
        *,
        obs_date - (row_number() OVER (PARTITION BY station_id, kind ORDER BY obs_date))::INTEGER
            AS spell
    FROM (
        SELECT station_id, obs_date, 'heat' AS kind, temp_max AS value
        FROM station_days WHERE temp_max >= 30
        UNION ALL SELECT station_id, obs_date, 'ice', temp_max FROM station_days WHERE temp_max < 0
        UNION ALL SELECT station_id, obs_date, 'wet', rain_qty FROM station_days WHERE rain_qty > 0
        UNION ALL SELECT station_id, obs_date, 'dry', NULL FROM station_days WHERE rain_qty <= 0
    )
)
GROUP BY station_id, kind, spell
HAVING n_days >= 3
