SELECT station_id, ts_text, ts FROM parsed
