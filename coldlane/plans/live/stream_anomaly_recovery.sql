WITH raw_sensor_data AS (FROM raw_sensor_data_live), anomalies AS (
    SELECT DISTINCT container_id, timestamp AS anomaly_ts FROM ${valid_readings} WHERE anomaly
)
SELECT anomalies.*, min(timestamp) AS recovered_ts,
    (epoch_us(min(timestamp)) - epoch_us(anomaly_ts)) / 6e7 AS recovery_minutes
FROM anomalies LEFT JOIN (FROM ${judged_readings} WHERE NOT outside) later
    ON later.container_id = anomalies.container_id
    AND timestamp > anomaly_ts AND timestamp <= anomaly_ts + INTERVAL 6 HOUR
GROUP BY anomalies.container_id, anomaly_ts
