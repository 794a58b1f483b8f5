SELECT
    region_id,
    obs_date + to_hours(6 * (hour // 6 - steps_back)) AS window_start,
    count(*) AS n_values,
    min(temp_c) AS temp_min,
    max(temp_c) AS temp_max,
    avg(temp_c) AS temp_avg
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM typed)
JOIN stations USING (station_id)
WHERE temp_c IS NOT NULL
    AND region_id IS NOT NULL
    AND received_at BETWEEN ts - INTERVAL 24 HOUR AND ts + INTERVAL 24 HOUR
GROUP BY ALL
