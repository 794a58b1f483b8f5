WITH spikes AS (
    SELECT
        station_id, ts,
        temp_c - lag(temp_c) OVER by_time AS over_previous,
        temp_c - lead(temp_c) OVER by_time AS over_next
    FROM temp_points
    WHERE abs(temp_c) <= 60
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ts)
    QUALIFY lag(ts) OVER by_time >= ts - INTERVAL 6 HOUR
        AND lead(ts) OVER by_time <= ts + INTERVAL 6 HOUR
        AND ((over_previous > 10 AND over_next > 10) OR (over_previous < -10 AND over_next < -10))
)
SELECT
    station_id, obs_date,
    count(*) FILTER (abs(temp_c) > 60) AS n_out_of_range,
    count(over_next) AS n_spikes,
    count(kept) AS n_kept,
    min(kept) AS temp_min,
    max(kept) AS temp_max,
    avg(kept) AS temp_avg,
    median(kept) AS temp_med
FROM (
    SELECT *, CASE WHEN abs(temp_c) <= 60 AND over_next IS NULL THEN temp_c END AS kept
    FROM temp_points
    LEFT JOIN spikes USING (station_id, ts)
)
GROUP BY ALL
