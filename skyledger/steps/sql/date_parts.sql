SELECT station_id, ts, year, month, day, hour FROM typed
