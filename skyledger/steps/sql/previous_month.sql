SELECT DISTINCT
    station_id, as_of,
    year(month_end)::INTEGER AS year,
    month(month_end)::INTEGER AS month,
    strftime(month_end, '%Y%m')::INTEGER AS year_month
FROM (
    SELECT
        station_id,
        received_at::DATE AS as_of,
        date_trunc('month', received_at) - INTERVAL 1 DAY AS month_end
    FROM readings
)
