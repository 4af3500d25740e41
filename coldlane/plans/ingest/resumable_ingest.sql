WITH raw_sensor_data AS ${topic_readings}
FROM ${stg_sensor_data}
