-- Views that every SQL definition may use: typed readings, their hours, days and months, and the
-- stored reports without NaN.
WITH parsed AS (
    SELECT
        station_id,
        ts AS ts_text,
        CASE WHEN regexp_full_match(
            ts,
            ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d'
            || '(:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-4]):[0-5]\d)?)?)? *'
        ) AND NOT starts_with(trim(ts), '0000')
        THEN try_cast(regexp_extract(ts, '\d{4}-\d\d-\d\d([ T][\d:.]+)?') AS TIMESTAMP)
        END AS ts,
        if(isnan(temp_c), NULL, temp_c) AS temp_c,
        if(isnan(rain_day), NULL, rain_day) AS rain_day,
        if(isnan(rain_month), NULL, rain_month) AS rain_month,
        if(isnan(lux), NULL, lux) AS lux,
        received_at
    FROM readings
),
typed AS (
    SELECT
        * EXCLUDE (ts_text),
        ts::DATE AS obs_date,
        year(ts)::INTEGER AS year,
        month(ts)::INTEGER AS month,
        (year(ts) * 100 + month(ts))::INTEGER AS year_month,
        day(ts)::INTEGER AS day,
        hour(ts)::INTEGER AS hour
    FROM parsed
    WHERE ts IS NOT NULL
),
station_hours AS (
    SELECT
        station_id, year_month, obs_date, hour,
        avg(temp_c) AS temp_mean,
        count(lux) AS n_values,
        coalesce(sum(lux), 0) AS lux_sum,
        avg(lux) AS lux_mean,
        (coalesce(sum(lux), 0) >= 15189.87)::INTEGER AS sunny_by_sum,
        coalesce(avg(lux) * 0.0079 > 120, false)::INTEGER AS sunny_by_mean
    FROM typed
    GROUP BY ALL
),
station_days AS (
    SELECT *
    FROM (
        SELECT
            station_id, year, month, year_month, day, obs_date,
            min(temp_c) AS temp_min,
            max(temp_c) AS temp_max,
            avg(temp_c) AS temp_avg,
            median(temp_c) AS temp_med,
            max(rain_day) AS rain_qty,
            coalesce(sum(lux), 0) * 0.0079 AS solar_radiation
        FROM typed
        GROUP BY ALL
    )
    JOIN (
        SELECT
            station_id, obs_date,
            sum(sunny_by_sum)::BIGINT AS hours_by_sum,
            sum(sunny_by_mean)::BIGINT AS hours_by_mean
        FROM station_hours
        GROUP BY ALL
    ) USING (station_id, obs_date)
),
day_classes AS (
    SELECT
        *,
        CASE
            WHEN temp_max >= 35 THEN 'desert'
            WHEN temp_max >= 30 THEN 'hot'
            WHEN temp_max >= 25 THEN 'summer'
            WHEN temp_max < 0 THEN 'ice'
            ELSE 'none'
        END AS tmax_class,
        CASE
            WHEN temp_min >= 20 THEN 'tropical'
            WHEN temp_min < 0 THEN 'frost'
            ELSE 'none'
        END AS tmin_class,
        coalesce(temp_med >= 5, false) AS vegetation_day,
        coalesce(rain_qty > 0, false) AS rainy_day
    FROM station_days
),
daily_report AS (
    SELECT
        station_id, year, month, year_month, day, temp_min, temp_max,
        round_even(temp_avg * 10, 0) / 10 + 0.0 AS temp_avg,
        round_even(temp_med * 10, 0) / 10 + 0.0 AS temp_med,
        rain_qty,
        round_even(solar_radiation, 0) + 0.0 AS solar_radiation,
        hours_by_sum AS sunshine_hours
    FROM station_days
),
monthly_report AS (
    SELECT *
    FROM (
        SELECT
            station_id, year, month, year_month,
            day(last_day(min(obs_date)))::INTEGER AS days_in_month,
            max(temp_c) AS temp_max,
            min(temp_c) AS temp_min,
            median(temp_c) AS temp_med,
            round_even(avg(temp_c) * 10, 0) / 10 + 0.0 AS temp_avg
        FROM typed
        GROUP BY ALL
    )
    JOIN (
        SELECT
            station_id, year_month,
            count(*) FILTER (tmax_class = 'desert') AS desert_days,
            count(*) FILTER (tmax_class = 'hot') AS hot_days,
            count(*) FILTER (tmin_class = 'tropical') AS tropical_nights,
            count(*) FILTER (tmax_class = 'summer') AS summer_days,
            count(*) FILTER (vegetation_day) AS vegetation_days,
            count(*) FILTER (tmin_class = 'frost') AS frost_days,
            count(*) FILTER (tmax_class = 'ice') AS ice_days
        FROM day_classes
        GROUP BY ALL
    ) USING (station_id, year_month)
    JOIN (
        SELECT station_id, year_month, max(rain_month) AS rain_total FROM typed GROUP BY ALL
    ) USING (station_id, year_month)
    JOIN (
        SELECT
            station_id, year_month,
            count(*) FILTER (rainy_day) AS rainy_days,
            sum(hours_by_mean)::BIGINT AS sunshine_hours
        FROM day_classes
        GROUP BY ALL
    ) USING (station_id, year_month)
),
checkpoints AS (
    SELECT
        station_id,
        max(year_month) AS checkpoint_month,
        max(make_date(year, month, 1))::TIMESTAMP AS checkpoint_start
    FROM stored_calendar
    GROUP BY ALL
),
temp_points AS (
    SELECT station_id, ts, obs_date, max(temp_c) AS temp_c
    FROM typed
    WHERE temp_c IS NOT NULL
    GROUP BY ALL
),
rain_points AS (
    SELECT
        station_id, ts,
        coalesce(counter < lag(counter) OVER by_time, false) AS was_reset,
        CASE WHEN counter < lag(counter) OVER by_time THEN counter
            ELSE coalesce(counter - lag(counter) OVER by_time, 0)
        END AS rain
    FROM (
        SELECT station_id, ts, max(rain_month) AS counter
        FROM typed
        WHERE rain_month >= 0
        GROUP BY ALL
    )
    WINDOW by_time AS (PARTITION BY station_id ORDER BY ts)
),
history_days AS (
    SELECT
        station_id, year, month, year_month, day, sunshine_hours,
        make_date(year, month, day) AS obs_date,
        if(isnan(temp_min), NULL, temp_min) AS temp_min,
        if(isnan(temp_max), NULL, temp_max) AS temp_max,
        if(isnan(temp_avg), NULL, temp_avg) AS temp_avg,
        if(isnan(temp_med), NULL, temp_med) AS temp_med,
        if(isnan(rain_qty), NULL, rain_qty) AS rain_qty
    FROM stored_daily
),
history_temp AS (
    SELECT
        station_id, year, month, year_month,
        if(isnan(temp_min), NULL, temp_min) AS temp_min,
        if(isnan(temp_max), NULL, temp_max) AS temp_max,
        if(isnan(temp_avg), NULL, temp_avg) AS temp_avg
    FROM stored_temp_monthly
),
history_rain AS (
    SELECT * REPLACE (if(isnan(rain_total), NULL, rain_total) AS rain_total)
    FROM stored_rain_monthly
),
located AS (
    SELECT *
    FROM stations
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
