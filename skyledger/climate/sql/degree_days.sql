SELECT
    *,
    sum(growing) OVER (PARTITION BY station_id, year_month // 100 ORDER BY year_month)
        AS growing_to_date
FROM (
    SELECT
        station_id, year_month,
        count(*) AS n_days,
        sum(greatest(18 - temp_avg, 0)) AS heating,
        sum(greatest(temp_avg - 18, 0)) AS cooling,
        sum(greatest(temp_avg - 5, 0)) AS growing
    FROM station_days
    WHERE temp_avg IS NOT NULL
    GROUP BY ALL
)
