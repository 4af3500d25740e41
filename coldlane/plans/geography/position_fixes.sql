SELECT container_id, timestamp, reading_id, gps_lat, gps_lon
FROM ${stg_sensor_data}
WHERE container_id IS NOT NULL AND timestamp IS NOT NULL
    AND abs(gps_lat) <= 90 AND abs(gps_lon) <= 180
