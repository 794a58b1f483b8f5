SELECT
    months.station_id,
    strftime(start, '%Y%m')::INTEGER AS year_month,
    day(last_day(start))::INTEGER AS days_in_month,
    count(DISTINCT obs_date) AS observed_days,
    count(DISTINCT day * 24 + hour) AS observed_hours,
    count(DISTINCT obs_date) FILTER (temp_c IS NOT NULL) AS temp_days,
    observed_hours / (24 * days_in_month) AS hour_coverage
FROM (
    SELECT
        station_id,
        unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS start
    FROM typed
    GROUP BY station_id
) AS months
LEFT JOIN typed ON typed.station_id = months.station_id AND date_trunc('month', ts) = start
GROUP BY months.station_id, start
