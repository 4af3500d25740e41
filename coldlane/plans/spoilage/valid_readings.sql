SELECT * FROM ${stg_sensor_data}
WHERE container_id IS NOT NULL AND timestamp IS NOT NULL
    AND isfinite(temperature_c) AND humidity_pct BETWEEN 0 AND 100
