SELECT
    station_id, ts, temp_c, rain_day, rain_month, lux, received_at,
    count(*) OVER (PARTITION BY station_id, ts) AS n_copies
FROM typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, ts
    ORDER BY received_at DESC, temp_c DESC NULLS LAST, rain_day DESC NULLS LAST,
        rain_month DESC NULLS LAST, lux DESC NULLS LAST
)
