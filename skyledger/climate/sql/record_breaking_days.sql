SELECT *
FROM (
    SELECT
        station_id, today.obs_date, 'high' AS kind,
        today.temp_max AS new_value,
        max(earlier.temp_max) AS old_value,
        first(earlier.obs_date ORDER BY earlier.temp_max DESC NULLS LAST, earlier.obs_date)
            AS old_date
    FROM history_days AS today
    JOIN history_days AS earlier USING (station_id, month)
    WHERE earlier.obs_date < today.obs_date
    GROUP BY ALL
    UNION ALL
    SELECT
        station_id, today.obs_date, 'low',
        today.temp_min,
        min(earlier.temp_min),
        first(earlier.obs_date ORDER BY earlier.temp_min NULLS LAST, earlier.obs_date)
    FROM history_days AS today
    JOIN history_days AS earlier USING (station_id, month)
    WHERE earlier.obs_date < today.obs_date
    GROUP BY ALL
)
WHERE if(kind = 'high', new_value > old_value, new_value < old_value)
