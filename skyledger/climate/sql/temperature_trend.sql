SELECT
    station_id,
    count(*) AS n_pairs,
    10 * median((later.temp_avg - earlier.temp_avg) / (later.year - earlier.year))
        AS trend_per_decade,
    sum(sign(later.temp_avg - earlier.temp_avg))::BIGINT AS kendall_s
FROM history_temp AS earlier
JOIN history_temp AS later USING (station_id, month)
WHERE later.year > earlier.year AND later.temp_avg - earlier.temp_avg IS NOT NULL
GROUP BY ALL
