WITH all_days AS (
    SELECT station_id, obs_date, temp_max, temp_min, rain_qty FROM history_days
    UNION ALL
    SELECT station_id, obs_date, temp_max, temp_min, rain_qty
    FROM station_days ANTI JOIN history_days USING (station_id, obs_date)
),
bests AS (
    SELECT
        *,
        [
            max(temp_max) OVER station, min(temp_min) OVER station, max(temp_min) OVER station,
            min(temp_max) OVER station, max(rain_qty) OVER station
        ] AS best
    FROM all_days
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, record, record_value, min(obs_date) AS obs_date, count(*) AS n_dates
FROM (
    SELECT
        station_id, obs_date,
        unnest(['highest_temp', 'lowest_temp', 'warmest_night', 'coldest_day', 'wettest_day'])
            AS record,
        unnest([temp_max, temp_min, temp_min, temp_max, rain_qty]) AS value,
        unnest(best) AS record_value
    FROM bests
)
WHERE value = record_value
GROUP BY ALL
