FROM ${stg_sensor_data}
