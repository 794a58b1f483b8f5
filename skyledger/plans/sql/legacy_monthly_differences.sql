WITH recent AS (
    SELECT typed.*, ts IS DISTINCT FROM checkpoint_start AS kept
    FROM typed
    LEFT JOIN checkpoints USING (station_id)
    WHERE year_month >= coalesce(checkpoint_month, 0)
),
limits AS (
    SELECT station_id, day(last_day(max(obs_date) FILTER (kept)))::INTEGER AS day_limit
    FROM recent
    GROUP BY ALL
),
by_hour AS (
    SELECT
        station_id, year_month, day, hour,
        count(*) FILTER (NOT kept) AS dropped,
        min(temp_c) AS low,
        min(temp_c) FILTER (kept) AS kept_low,
        max(rain_day) > 0 AS rainy,
        max(rain_day) FILTER (kept) > 0 AS kept_rainy,
        avg(lux) * 0.0079 > 120 AS sunny,
        avg(lux) FILTER (kept) * 0.0079 > 120 AS kept_sunny
    FROM recent
    GROUP BY ALL
)
SELECT
    station_id, year_month, day_limit,
    sum(dropped)::BIGINT AS dropped_readings,
    min(low) AS temp_min,
    min(kept_low) AS legacy_temp_min,
    count(DISTINCT day) FILTER (rainy) AS rainy_days,
    count(DISTINCT day) FILTER (kept_rainy AND day <= day_limit) AS legacy_rainy_days,
    count(*) FILTER (sunny) AS sunshine_hours,
    count(*) FILTER (kept_sunny AND day <= day_limit) AS legacy_sunshine_hours
FROM by_hour
JOIN limits USING (station_id)
GROUP BY ALL
