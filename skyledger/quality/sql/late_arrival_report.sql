SELECT
    station_id, year_month,
    count(*) AS n_readings,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS over_1_hour,
    count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS over_24_hours,
    count(*) FILTER (date_trunc('month', received_at) > ts) AS after_month_end,
    count(*) FILTER (newest_before > ts) AS out_of_order,
    max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM (
    SELECT
        *,
        max(ts) OVER (
            PARTITION BY station_id ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM typed
)
GROUP BY ALL
