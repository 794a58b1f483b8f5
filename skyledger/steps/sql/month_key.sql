SELECT station_id, ts, strftime(ts, '%Y%m')::INTEGER AS year_month FROM typed
