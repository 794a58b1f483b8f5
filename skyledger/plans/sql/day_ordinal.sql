SELECT *, day <> day_ordinal AS mislabelled
FROM (
    SELECT
        station_id, year_month, day,
        row_number() OVER (PARTITION BY station_id, year_month ORDER BY day)::INTEGER AS day_ordinal
    FROM station_days
)
