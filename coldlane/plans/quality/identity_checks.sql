SELECT container_id, timestamp, reading_id, gps_lat, gps_lon,
    regexp_full_match(container_id, '[A-Z]{4}[0-9]{7}') IS false AS bad_container_id,
    (abs(gps_lat) <= 90) IS false AS bad_latitude,
    (abs(gps_lon) <= 180) IS false AS bad_longitude
FROM ${stg_sensor_data}
WHERE bad_container_id OR bad_latitude OR bad_longitude
