SELECT timestamp, container_id, commodity_type, temperature_c, humidity_pct, gps_lat, gps_lon,
    reading_id, anomaly
FROM ${decoded_messages}
WHERE reason IS NULL
