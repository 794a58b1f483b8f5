SELECT
    station_id,
    received_at AS last_heard,
    lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT station_id, received_at FROM readings)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > last_heard + INTERVAL 36 HOUR
