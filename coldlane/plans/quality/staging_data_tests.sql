SELECT *, failures = 0 AS passed
FROM (
    SELECT 'unique' AS test_name, 'reading_id' AS column_name, count(*) AS failures
    FROM ${duplicate_reading_ids}
    UNION ALL
    SELECT 'not_null', 'reading_id', count(*) - count(reading_id) FROM raw_sensor_data
    UNION ALL
    SELECT 'not_null', 'container_id', count(*) - count(container_id) FROM raw_sensor_data
    UNION ALL
    SELECT 'not_null', 'timestamp', count(*) - count(timestamp) FROM raw_sensor_data
)
