SELECT
    station_id, last_ts, temp_ts,
    max(temp_c) FILTER (ts = temp_ts) AS temp_c,
    min(temp_c) FILTER (obs_date = last_ts::DATE) AS day_min,
    max(temp_c) FILTER (obs_date = last_ts::DATE) AS day_max,
    max(rain_day) FILTER (obs_date = last_ts::DATE) AS day_rain
FROM typed
JOIN (
    SELECT station_id, max(ts) AS last_ts, max(ts) FILTER (temp_c IS NOT NULL) AS temp_ts
    FROM typed
    GROUP BY ALL
) USING (station_id)
GROUP BY station_id, last_ts, temp_ts
