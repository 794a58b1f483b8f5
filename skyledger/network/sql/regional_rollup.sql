SELECT
    CASE grouping(region_id, year, month)
        WHEN 0 THEN 'region_month'
        WHEN 1 THEN 'region_year'
        WHEN 3 THEN 'region'
        ELSE 'network'
    END AS grain,
    region_id, year, month,
    count(DISTINCT station_id) AS n_stations,
    count(*) AS n_values,
    min(temp_c) AS temp_min,
    max(temp_c) AS temp_max,
    avg(temp_c) AS temp_avg,
    median(temp_c) AS temp_med
FROM typed
LEFT JOIN stations USING (station_id)
WHERE temp_c IS NOT NULL
GROUP BY ROLLUP (region_id, year, month)
HAVING n_values > 0
