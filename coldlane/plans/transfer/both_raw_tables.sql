SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp)
FROM (
    SELECT *, false AS is_live FROM raw_sensor_data
    UNION ALL
    SELECT *, true FROM raw_sensor_data_live
)
