SELECT
    station_id, year_month, measure, observed,
    avg(observed) OVER peers AS normal,
    observed - normal AS anomaly,
    count(*) OVER peers AS n_years,
    rank() OVER (peers ORDER BY observed DESC) AS rank_highest
FROM (
    SELECT station_id, year_month, 'temp_avg' AS measure, temp_avg AS observed FROM history_temp
    UNION ALL
    SELECT station_id, year_month, 'rain_total', rain_total FROM history_rain
    UNION ALL
    SELECT station_id, year_month, 'sunshine_hours', sunshine_hours FROM stored_sun_monthly
)
WHERE observed IS NOT NULL
WINDOW peers AS (PARTITION BY station_id, year_month % 100, measure)
