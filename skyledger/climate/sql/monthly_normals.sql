SELECT
    station_id, month, temp_normal, rain_normal, sunshine_normal,
    coalesce(temp_years, 0) AS temp_years,
    coalesce(rain_years, 0) AS rain_years,
    coalesce(sunshine_years, 0) AS sunshine_years,
    record_high, record_low
FROM (
    SELECT
        station_id, month,
        avg(temp_avg) AS temp_normal,
        count(temp_avg) AS temp_years,
        max(temp_max) AS record_high,
        min(temp_min) AS record_low
    FROM history_temp
    GROUP BY ALL
)
FULL JOIN (
    SELECT station_id, month, avg(rain_total) AS rain_normal, count(rain_total) AS rain_years
    FROM history_rain
    GROUP BY ALL
) USING (station_id, month)
FULL JOIN (
    SELECT
        station_id, month,
        avg(sunshine_hours) AS sunshine_normal,
        count(sunshine_hours) AS sunshine_years
    FROM stored_sun_monthly
    GROUP BY ALL
) USING (station_id, month)
