SELECT
    station_id, year_month, n_readings, checkpoint_start,
    if(c.year IS NULL, 'insert', 'update') AS calendar_action,
    if(year_month < checkpoint_month, 'skip', if(t.year IS NULL, 'insert', 'update'))
        AS temp_action,
    if(year_month < checkpoint_month, 'skip', if(r.year IS NULL, 'insert', 'update'))
        AS rain_action,
    if(year_month < checkpoint_month, 'skip', if(s.year IS NULL, 'insert', 'update'))
        AS sun_action
FROM (SELECT station_id, year_month, count(*) AS n_readings FROM typed GROUP BY ALL)
LEFT JOIN checkpoints USING (station_id)
LEFT JOIN stored_calendar AS c USING (station_id, year_month)
LEFT JOIN stored_temp_monthly AS t USING (station_id, year_month)
LEFT JOIN stored_rain_monthly AS r USING (station_id, year_month)
LEFT JOIN stored_sun_monthly AS s USING (station_id, year_month)
