SELECT
    station_id, year,
    count(DISTINCT obs_date) AS temp_days,
    max(obs_date) FILTER (temp_c < 0 AND month < 7) AS last_spring_frost,
    min(obs_date) FILTER (temp_c < 0 AND month >= 7) AS first_autumn_frost,
    (first_autumn_frost - last_spring_frost - 1)::INTEGER AS frost_free_days
FROM typed
WHERE temp_c IS NOT NULL
GROUP BY station_id, year
