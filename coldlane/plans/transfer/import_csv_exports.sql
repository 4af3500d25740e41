WITH files AS (FROM export_files), documents AS (
    SELECT file_name, to_json(map(
        ['timestamp', 'container_id', 'commodity_type', 'temperature_c', 'humidity_pct', 'gps_lat',
            'gps_lon', 'reading_id', 'anomaly'],
        fields
    )) AS document
    FROM ${csv_fields}
    WHERE len(fields) = 9
)
SELECT * EXCLUDE (document) REPLACE (timezone('UTC', timestamp) AS timestamp) FROM ${json_readings}
