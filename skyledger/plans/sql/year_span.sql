SELECT
    station_id,
    unnest(generate_series(first_year, last_year))::INTEGER AS year,
    first_year, last_year,
    last_year - first_year AS span
FROM (SELECT station_id, min(year) AS first_year FROM typed GROUP BY ALL)
JOIN (SELECT station_id, max(year) AS last_year FROM stored_calendar GROUP BY ALL)
    USING (station_id)
