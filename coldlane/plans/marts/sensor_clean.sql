SELECT container_id, commodity_type, * EXCLUDE (container_id, commodity_type, reading_id),
    if(temperature_c > 6, 'ALERT', 'NORMAL') AS temperature_status
FROM ${stg_sensor_data}
