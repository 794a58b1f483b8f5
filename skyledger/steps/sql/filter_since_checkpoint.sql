SELECT station_id, ts, temp_c, rain_day, rain_month, lux
FROM typed
LEFT JOIN checkpoints USING (station_id)
WHERE checkpoint_start IS NULL OR ts >= checkpoint_start
