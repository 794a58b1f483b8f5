SELECT
    obs_date, category,
    row_number() OVER (
        PARTITION BY obs_date, category
        ORDER BY if(category = 'coldest', observed, -observed), station_id
    )::INTEGER AS place,
    station_id, station_name, observed
FROM (
    SELECT station_id, obs_date, 'hottest' AS category, temp_max AS observed FROM station_days
    UNION ALL SELECT station_id, obs_date, 'coldest', temp_min FROM station_days
    UNION ALL SELECT station_id, obs_date, 'wettest', rain_qty FROM station_days WHERE rain_qty > 0
)
LEFT JOIN stations USING (station_id)
WHERE observed IS NOT NULL
QUALIFY place <= 3
