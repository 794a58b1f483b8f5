SELECT
    station_id, year,
    count(*) FILTER (temp_max > warm_limit) AS warm_days,
    count(*) FILTER (temp_min < cold_limit) AS cold_nights,
    warm_days / nullif(count(temp_max), 0) AS warm_share,
    cold_nights / nullif(count(temp_min), 0) AS cold_share
FROM history_days
JOIN (
    SELECT
        station_id, month,
        list(temp_max ORDER BY temp_max NULLS LAST)[(9 * count(temp_max) + 9) // 10] AS warm_limit,
        list(temp_min ORDER BY temp_min NULLS LAST)[(count(temp_min) + 9) // 10] AS cold_limit
    FROM history_days
    GROUP BY station_id, month
) USING (station_id, month)
GROUP BY station_id, year
