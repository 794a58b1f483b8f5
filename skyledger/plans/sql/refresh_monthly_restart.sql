WITH first_run AS (
    SELECT station_id, max(year_month) AS newest
    FROM typed
    WHERE received_at < TIMESTAMP '2023-12-16'
    GROUP BY ALL
),
counted AS (
    SELECT typed.*
    FROM typed
    LEFT JOIN first_run USING (station_id)
    WHERE received_at < TIMESTAMP '2023-12-16' OR year_month >= coalesce(newest, 0)
),
by_month AS (
    SELECT
        station_id, year_month,
        max(temp_c) AS temp_max,
        min(temp_c) AS temp_min,
        median(temp_c) AS temp_med,
        round_even(avg(temp_c) * 10, 0) / 10 + 0.0 AS temp_avg
    FROM counted
    GROUP BY ALL
),
by_day AS (
    SELECT
        station_id, year_month,
        count(*) FILTER (high >= 35) AS desert_days,
        count(*) FILTER (high >= 30 AND high < 35) AS hot_days,
        count(*) FILTER (low >= 20) AS tropical_nights,
        count(*) FILTER (high >= 25 AND high < 30) AS summer_days,
        count(*) FILTER (middle >= 5) AS vegetation_days,
        count(*) FILTER (low < 0) AS frost_days,
        count(*) FILTER (high < 0) AS ice_days,
        max(counter) AS rain_total,
        count(*) FILTER (rain > 0) AS rainy_days
    FROM (
        SELECT
            station_id, year_month, day,
            max(temp_c) AS high,
            min(temp_c) AS low,
            median(temp_c) AS middle,
            max(rain_day) AS rain,
            max(rain_month) AS counter
        FROM counted
        GROUP BY ALL
    )
    GROUP BY ALL
),
by_hour AS (
    SELECT station_id, year_month, count(*) FILTER (light * 0.0079 > 120) AS sunshine_hours
    FROM (SELECT station_id, year_month, day, hour, avg(lux) AS light FROM counted GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM (SELECT station_id, year, month, year_month, days_in_month FROM monthly_report)
LEFT JOIN by_month USING (station_id, year_month)
LEFT JOIN by_day USING (station_id, year_month)
LEFT JOIN by_hour USING (station_id, year_month)
