SELECT * REPLACE (
    nullif(container_id, '') AS container_id,
    nullif(commodity_type, '') AS commodity_type,
    nullif(reading_id, '') AS reading_id
)
FROM ${stg_sensor_data}
