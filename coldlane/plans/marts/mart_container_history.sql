SELECT container_id, commodity_type, avg(temperature_c) AS avg_temperature,
    max(temperature_c) AS max_temperature, min(temperature_c) AS min_temperature,
    count(*) AS total_readings
FROM raw_sensor_data
GROUP BY ALL
