WITH fresh AS (FROM ${topic_readings} EXCEPT FROM raw_sensor_data),
    grown AS (FROM raw_sensor_data UNION ALL FROM fresh)
SELECT merged.*,
    CASE WHEN earlier.container_id IS NULL THEN 'inserted'
        WHEN earlier.total_valid_readings < merged.total_valid_readings THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (WITH raw_sensor_data AS (FROM grown) FROM ${container_latest_state}) merged
    LEFT JOIN ${container_latest_state} earlier USING (container_id)
