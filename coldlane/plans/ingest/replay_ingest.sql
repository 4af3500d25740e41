FROM ${stg_sensor_data} UNION ALL FROM ${resumable_ingest}
