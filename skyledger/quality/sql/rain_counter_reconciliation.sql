SELECT
    station_id, year_month, rain_total, daily_sum,
    daily_sum - rain_total AS difference,
    CASE
        WHEN difference > 0.5 THEN 'daily_higher'
        WHEN difference < -0.5 THEN 'monthly_higher'
        WHEN difference IS NOT NULL THEN 'agree'
        ELSE 'unknown'
    END AS status
FROM monthly_report
JOIN (
    SELECT station_id, year_month, sum(rain_qty) AS daily_sum FROM station_days GROUP BY ALL
) USING (station_id, year_month)
