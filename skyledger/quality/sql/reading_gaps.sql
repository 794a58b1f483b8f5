SELECT station_id, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM (
    SELECT *, median(micros) OVER (PARTITION BY station_id) AS usual
    FROM (
        SELECT
            station_id,
            ts AS gap_start,
            lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_end,
            epoch_us(gap_end) - epoch_us(ts) AS micros
        FROM (SELECT DISTINCT station_id, ts FROM typed)
    )
)
WHERE micros > 3 * usual
