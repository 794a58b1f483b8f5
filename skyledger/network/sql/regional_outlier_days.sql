SELECT
    station_id, obs_date, region_id,
    count(*) OVER peers AS n_stations,
    sea_level_temp,
    median(sea_level_temp) OVER peers AS region_median,
    sea_level_temp - region_median AS deviation
FROM (
    SELECT *, temp_avg + 0.0065 * elevation_m AS sea_level_temp
    FROM station_days
    JOIN stations USING (station_id)
    WHERE region_id IS NOT NULL AND temp_avg IS NOT NULL AND NOT isnan(elevation_m)
)
WINDOW peers AS (PARTITION BY region_id, obs_date)
QUALIFY n_stations >= 3 AND round(abs(deviation), 6) > 4
