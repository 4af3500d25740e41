SELECT * EXCLUDE (gps_lat, gps_lon, anomaly)
FROM ${sensor_clean} LEFT JOIN commodity_prices USING (commodity_type)
