WITH monthly_keys AS (
    SELECT station_id, year_month FROM stored_temp_monthly
    UNION SELECT station_id, year_month FROM stored_rain_monthly
    UNION SELECT station_id, year_month FROM stored_sun_monthly
),
counts AS (
    SELECT
        station_id, year, month, year_month, 1 AS per_day,
        unnest([
            desert_days, hot_days, tropical_nights, summer_days, vegetation_days, frost_days,
            ice_days
        ]) AS n
    FROM stored_temp_monthly
    UNION ALL SELECT station_id, year, month, year_month, 1, rainy_days FROM stored_rain_monthly
    UNION ALL SELECT station_id, year, month, year_month, 24, sunshine_hours FROM stored_sun_monthly
)
SELECT station_id, year_month, 'wrong_length' AS problem
FROM stored_calendar
WHERE days_in_month IS DISTINCT FROM day(last_day(make_date(year, month, 1)))
UNION
SELECT station_id, year_month, 'no_temp_row'
FROM stored_calendar ANTI JOIN stored_temp_monthly USING (station_id, year_month)
UNION
SELECT station_id, year_month, 'no_rain_row'
FROM stored_calendar ANTI JOIN stored_rain_monthly USING (station_id, year_month)
UNION
SELECT station_id, year_month, 'no_sun_row'
FROM stored_calendar ANTI JOIN stored_sun_monthly USING (station_id, year_month)
UNION
SELECT station_id, year_month, 'not_in_calendar'
FROM monthly_keys ANTI JOIN stored_calendar USING (station_id, year_month)
UNION
SELECT station_id, year_month, 'bad_count'
FROM counts
WHERE n IS NULL OR n < 0 OR n > per_day * day(last_day(make_date(year, month, 1)))
UNION SELECT station_id, year_month, 'min_above_max' FROM history_temp WHERE temp_min > temp_max
UNION SELECT station_id, year_month, 'min_above_max' FROM history_days WHERE temp_min > temp_max
UNION SELECT station_id, year_month, 'negative_rain' FROM history_rain WHERE rain_total < 0
UNION SELECT station_id, year_month, 'negative_rain' FROM history_days WHERE rain_qty < 0
