SELECT *, concat_ws(',',
    if(reading_id IS NULL, 'null_reading_id', NULL),
    if(container_id IS NULL, 'null_container_id', NULL),
    if(timestamp IS NULL, 'null_timestamp', NULL),
    if(isfinite(temperature_c), NULL, 'bad_temperature'),
    if(humidity_pct BETWEEN 0 AND 100, NULL, 'bad_humidity')
) AS reasons
FROM ${stg_sensor_data}
WHERE reasons <> ''
