WITH distances AS (
    SELECT
        station_id, lat_index, lon_index,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians((lat_index + 0.5) / 4 - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians((lat_index + 0.5) / 4))
                * sin(radians((lon_index + 0.5) / 4 - longitude) / 2) ^ 2
        ))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720))::INTEGER AS lon_index
        FROM (SELECT *, unnest(range(-360, 360))::INTEGER AS lat_index FROM located)
        WHERE abs(lat_index / 4 - latitude) < 1
    )
)
SELECT
    lat_index, lon_index, year_month,
    count(*) AS n_stations,
    sum(temp_avg / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temp_avg
FROM distances
JOIN history_temp USING (station_id)
WHERE km <= 30 AND temp_avg IS NOT NULL
GROUP BY ALL
