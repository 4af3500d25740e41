SELECT exported.*
FROM (FROM ${import_csv_exports} UNION ALL FROM ${import_json_exports}) exported
    JOIN export_files USING (file_name)
    ANTI JOIN ${stg_sensor_data} USING (container_id, timestamp, reading_id)
WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND reading_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY container_id, timestamp, reading_id
    ORDER BY modified_at DESC, file_name DESC, commodity_type DESC, temperature_c DESC,
        humidity_pct DESC, gps_lat DESC, gps_lon DESC, anomaly DESC
) = 1
