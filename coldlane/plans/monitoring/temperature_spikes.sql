SELECT container_id, timestamp, reading_id, temperature_c, anomaly,
    count(*) OVER last_day AS baseline_readings, avg(temperature_c) OVER last_day AS baseline_c,
    temperature_c - baseline_c AS rise_c
FROM ${distinct_readings}
WINDOW last_day AS (
    PARTITION BY container_id ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_readings >= 4 AND round(rise_c, 6) >= 3
