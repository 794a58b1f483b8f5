SELECT
    station_id,
    row_number() OVER (
        PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id
    )::INTEGER AS place,
    neighbour_id, distance_km
FROM (
    SELECT
        a.station_id,
        b.station_id AS neighbour_id,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(b.latitude - a.latitude) / 2) ^ 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2
        ))) AS distance_km
    FROM located AS a
    JOIN located AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
)
WHERE distance_km <= 50 AND neighbour_id <> station_id
QUALIFY place <= 5
