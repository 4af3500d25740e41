SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp) FROM raw_sensor_data
