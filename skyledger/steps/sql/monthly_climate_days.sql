SELECT
    station_id, year_month,
    desert_days, hot_days, tropical_nights, summer_days, vegetation_days, frost_days, ice_days
FROM monthly_report
