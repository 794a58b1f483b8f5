WITH known AS (
    SELECT station_id, region_id, obs_date, temp_avg
    FROM history_days
    JOIN stations USING (station_id)
    WHERE region_id IS NOT NULL AND temp_avg IS NOT NULL
),
peer_means AS (
    SELECT span.station_id, obs_date, avg(peer.temp_avg) AS peer_mean, count(*) AS n_peers
    FROM (
        SELECT
            station_id, region_id,
            unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
        FROM known
        GROUP BY station_id, region_id
    ) AS span
    JOIN known AS peer USING (region_id, obs_date)
    WHERE peer.station_id <> span.station_id
    GROUP BY ALL
)
SELECT
    station_id, obs_date,
    peer_mean + avg(temp_avg - peer_mean) OVER (PARTITION BY station_id) AS temp_estimate,
    n_peers
FROM peer_means
LEFT JOIN known USING (station_id, obs_date)
QUALIFY temp_avg IS NULL AND temp_estimate IS NOT NULL
