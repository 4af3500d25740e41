SELECT * FROM ${stg_sensor_data}
WHERE reading_id IS NULL OR container_id IS NULL OR timestamp IS NULL
