SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(earlier) AS window_start,
    commodity_type, avg(temperature_c) FILTER (isfinite(temperature_c)) AS avg_temperature,
    avg(humidity_pct) FILTER (isfinite(humidity_pct)) AS avg_humidity,
    count(*) AS total_readings, count(*) FILTER (anomaly) AS anomalies,
    count(*) FILTER (isfinite(temperature_c) AND temperature_c > 6) AS alerts
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${stg_sensor_data})
WHERE timestamp IS NOT NULL
GROUP BY ALL
