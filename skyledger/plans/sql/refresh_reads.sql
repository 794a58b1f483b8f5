SELECT
    year_month,
    count(*) AS n_stations,
    sum(n)::BIGINT AS n_readings,
    count(*) FILTER (due) AS due_stations,
    sum(if(due, n, 0))::BIGINT AS due_readings,
    CASE
        WHEN due_readings = 0 THEN 'skip'
        WHEN 2 * due_readings >= n_readings THEN 'whole'
        ELSE 'stations'
    END AS access
FROM (
    SELECT station_id, year_month, year_month >= coalesce(checkpoint_month, 0) AS due, count(*) AS n
    FROM typed
    LEFT JOIN checkpoints USING (station_id)
    GROUP BY ALL
)
GROUP BY year_month
