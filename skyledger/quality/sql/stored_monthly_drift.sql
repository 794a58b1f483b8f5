SELECT station_id, year_month, measure, stored_value, fresh_value
FROM (
    SELECT station_id, year_month, 'temp_max' AS measure, temp_max AS stored_value FROM history_temp
    UNION ALL SELECT station_id, year_month, 'temp_min', temp_min FROM history_temp
    UNION ALL SELECT station_id, year_month, 'rain_total', rain_total FROM history_rain
    UNION ALL SELECT station_id, year_month, 'rainy_days', rainy_days FROM history_rain
    UNION ALL
    SELECT station_id, year_month, 'sunshine_hours', sunshine_hours FROM stored_sun_monthly
)
JOIN (
    SELECT
        station_id, year_month,
        unnest(['temp_max', 'temp_min', 'rain_total', 'rainy_days', 'sunshine_hours']) AS measure,
        unnest([temp_max, temp_min, rain_total, rainy_days, sunshine_hours]) AS fresh_value
    FROM monthly_report
) USING (station_id, year_month, measure)
WHERE (stored_value IS NULL) <> (fresh_value IS NULL) OR abs(stored_value - fresh_value) > 1e-6
