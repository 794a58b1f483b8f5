SELECT station_id, ts, lux, lux * 0.0079 AS irradiance FROM typed
