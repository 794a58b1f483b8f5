WITH counter_points AS (
    SELECT
        station_id, obs_date, ts,
        max(rain_day) AS counter,
        lag(max(rain_day)) OVER (PARTITION BY station_id, obs_date ORDER BY ts) AS counter_before
    FROM typed
    WHERE rain_day IS NOT NULL
    GROUP BY station_id, obs_date, ts
),
counter_days AS (
    SELECT
        station_id, obs_date,
        arg_min(counter, ts) AS opening,
        arg_max(counter, ts) AS closing,
        min(ts) FILTER (counter < counter_before) AS reset_ts
    FROM counter_points
    GROUP BY ALL
)
SELECT
    today.station_id, today.obs_date,
    yesterday.closing AS carried_value,
    today.reset_ts,
    max(counter) AS reported_rain,
    max(counter) FILTER (ts >= today.reset_ts) AS corrected_rain
FROM counter_days AS today
JOIN counter_points USING (station_id, obs_date)
JOIN counter_days AS yesterday
    ON yesterday.station_id = today.station_id AND yesterday.obs_date = today.obs_date - 1
WHERE yesterday.closing > 0 AND today.opening >= yesterday.closing AND today.reset_ts IS NOT NULL
GROUP BY ALL
