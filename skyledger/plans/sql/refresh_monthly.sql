WITH due AS (
    SELECT monthly_report.*
    FROM monthly_report
    LEFT JOIN checkpoints USING (station_id)
    WHERE year_month >= coalesce(checkpoint_month, 0)
),
new_calendar AS (
    SELECT station_id, year, month, year_month, days_in_month FROM monthly_report
    UNION ALL
    SELECT * FROM stored_calendar ANTI JOIN monthly_report USING (station_id, year_month)
),
new_temp AS (
    SELECT * EXCLUDE (days_in_month, rain_total, rainy_days, sunshine_hours) FROM due
    UNION ALL
    SELECT * FROM stored_temp_monthly ANTI JOIN due USING (station_id, year_month)
),
new_rain AS (
    SELECT station_id, year, month, year_month, rain_total, rainy_days FROM due
    UNION ALL
    SELECT * FROM stored_rain_monthly ANTI JOIN due USING (station_id, year_month)
),
new_sun AS (
    SELECT station_id, year, month, year_month, sunshine_hours FROM due
    UNION ALL
    SELECT * FROM stored_sun_monthly ANTI JOIN due USING (station_id, year_month)
)
SELECT *
FROM new_calendar
FULL JOIN new_temp USING (station_id, year, month, year_month)
FULL JOIN new_rain USING (station_id, year, month, year_month)
FULL JOIN new_sun USING (station_id, year, month, year_month)
