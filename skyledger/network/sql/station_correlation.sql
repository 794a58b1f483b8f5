WITH changes AS (
    SELECT station_id, region_id, today.obs_date, today.temp_avg - yesterday.temp_avg AS change
    FROM history_days AS today
    JOIN history_days AS yesterday USING (station_id)
    JOIN stations USING (station_id)
    WHERE yesterday.obs_date = today.obs_date - 1 AND change IS NOT NULL
)
SELECT
    a.station_id AS station_a,
    b.station_id AS station_b,
    region_id,
    count(*) AS n_days,
    CASE WHEN round(min(a.change), 6) < round(max(a.change), 6)
        AND round(min(b.change), 6) < round(max(b.change), 6)
        THEN corr(a.change, b.change)
    END AS correlation
FROM changes AS a
JOIN changes AS b USING (region_id, obs_date)
WHERE a.station_id < b.station_id
GROUP BY ALL
HAVING n_days >= 30
