SELECT *
FROM (
    SELECT
        station_id, year,
        count(DISTINCT obs_date) AS observed_days,
        max(temp_c) AS temp_max,
        min(temp_c) AS temp_min,
        median(temp_c) AS temp_med,
        round_even(avg(temp_c) * 10, 0) / 10 + 0.0 AS temp_avg
    FROM typed
    GROUP BY ALL
)
JOIN (
    SELECT
        station_id, year,
        sum(desert_days)::BIGINT AS desert_days,
        sum(hot_days)::BIGINT AS hot_days,
        sum(tropical_nights)::BIGINT AS tropical_nights,
        sum(summer_days)::BIGINT AS summer_days,
        sum(vegetation_days)::BIGINT AS vegetation_days,
        sum(frost_days)::BIGINT AS frost_days,
        sum(ice_days)::BIGINT AS ice_days,
        sum(rain_total) AS rain_total,
        sum(rainy_days)::BIGINT AS rainy_days,
        sum(sunshine_hours)::BIGINT AS sunshine_hours
    FROM monthly_report
    GROUP BY ALL
) USING (station_id, year)
