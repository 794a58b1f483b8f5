SELECT fresh.*, CASE WHEN kept.year IS NULL THEN 'insert' ELSE 'update' END AS action
FROM daily_report AS fresh
SEMI JOIN (
    SELECT * FROM typed WHERE date_trunc('month', received_at) > date_trunc('month', ts)
) USING (station_id, year_month, day)
LEFT JOIN stored_daily AS kept USING (station_id, year_month, day)
