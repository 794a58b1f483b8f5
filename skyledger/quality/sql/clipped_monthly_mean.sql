WITH RECURSIVE remaining AS (
    SELECT station_id, year_month, temp_c, 0 AS n_rounds FROM typed WHERE temp_c IS NOT NULL
    UNION ALL
    SELECT station_id, year_month, temp_c, n_rounds + 1
    FROM (
        SELECT
            *,
            abs(temp_c - avg(temp_c) OVER in_month)
                > 3 * stddev_pop(temp_c) OVER in_month + 1e-9 AS outlier
        FROM remaining
        WINDOW in_month AS (PARTITION BY station_id, year_month)
    )
    QUALIFY bool_or(outlier) OVER (PARTITION BY station_id, year_month) AND NOT outlier
)
SELECT
    station_id, year_month, n_rounds,
    count(*) AS n_kept,
    max(count(*)) OVER in_month - count(*) AS n_discarded,
    avg(temp_c) AS temp_avg,
    stddev_pop(temp_c) AS temp_stddev
FROM remaining
GROUP BY station_id, year_month, n_rounds
WINDOW in_month AS (PARTITION BY station_id, year_month)
QUALIFY n_rounds = max(n_rounds) OVER in_month
