WITH counted AS (
    SELECT *
    FROM typed
    WHERE received_at < obs_date + INTERVAL 48 HOUR
        AND obs_date + INTERVAL 48 HOUR <= (SELECT max(received_at) FROM typed)
)
SELECT *
FROM (
    SELECT
        station_id, year, month, year_month, day,
        min(temp_c) AS temp_min,
        max(temp_c) AS temp_max,
        round_even(avg(temp_c) * 10, 0) / 10 + 0.0 AS temp_avg,
        round_even(median(temp_c) * 10, 0) / 10 + 0.0 AS temp_med,
        max(rain_day) AS rain_qty,
        round_even(coalesce(sum(lux), 0) * 0.0079, 0) + 0.0 AS solar_radiation
    FROM counted
    GROUP BY ALL
)
JOIN (
    SELECT station_id, year_month, day, count(*) FILTER (light >= 15189.87) AS sunshine_hours
    FROM (SELECT station_id, year_month, day, hour, sum(lux) AS light FROM counted GROUP BY ALL)
    GROUP BY ALL
) USING (station_id, year_month, day)
