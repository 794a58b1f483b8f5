WITH totals AS (
    SELECT
        station_id, year, obs_date,
        month * 100 + day AS month_day,
        sum(rain_qty) OVER (PARTITION BY station_id, year ORDER BY obs_date) AS rain_to_date
    FROM history_days
)
SELECT today.station_id, today.obs_date, today.rain_to_date, year_ago.rain_to_date AS rain_last_year
FROM totals AS today
ASOF LEFT JOIN totals AS year_ago
    ON today.station_id = year_ago.station_id
    AND today.year = year_ago.year + 1
    AND today.month_day >= year_ago.month_day
