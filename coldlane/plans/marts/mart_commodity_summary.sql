SELECT commodity_type, avg(temperature_c) AS avg_temperature, avg(humidity_pct) AS avg_humidity,
    count(*) AS total_readings, count(*) FILTER (anomaly) AS anomalies
FROM raw_sensor_data
GROUP BY ALL
