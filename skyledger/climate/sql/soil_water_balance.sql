WITH RECURSIVE usable AS MATERIALIZED (
    SELECT station_id, obs_date, rain_qty,
        row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS place,
        2 * pi() * dayofyear(obs_date) / 365 AS season,
        radians(latitude) AS phi,
        0.409 * sin(season - 1.39) AS declination,
        acos(least(greatest(-tan(phi) * tan(declination), -1), 1)) AS sunset,
        37.586 * (1 + 0.033 * cos(season)) * (
            sunset * sin(phi) * sin(declination) + cos(phi) * cos(declination) * sin(sunset)
        ) AS radiation,
        greatest(0, 0.0023 * 0.408 * radiation
            * ((temp_min + temp_max) / 2 + 17.8) * sqrt(temp_max - temp_min)) AS evaporation_mm
    FROM history_days JOIN located USING (station_id)
    WHERE temp_min <= temp_max AND rain_qty >= 0
),
balance AS (
    SELECT station_id, obs_date, place, evaporation_mm, evaporation_mm - rain_qty AS need
    FROM usable
    WHERE place = 1
    UNION ALL
    SELECT today.station_id, today.obs_date, today.place, today.evaporation_mm,
        least(greatest(need, 0), 100) + today.evaporation_mm - today.rain_qty
    FROM balance JOIN usable AS today
        ON today.station_id = balance.station_id AND today.place = balance.place + 1
)
SELECT station_id, obs_date, evaporation_mm,
    least(greatest(need, 0), 100) AS deficit_mm,
    greatest(-need, 0) AS runoff_mm,
    greatest(need - 100, 0) AS shortage_mm
FROM balance
