-- The container state as it stood after each of the container's timestamps.
SELECT container_id, commodity_type,
    min(timestamp) OVER so_far AS first_reading_ts,
    timestamp AS latest_reading_ts,
    (epoch_us(timestamp) - epoch_us(min(timestamp) OVER so_far)) / 3.6e9 AS hours_elapsed,
    temperature_c AS current_temperature_c, humidity_pct AS current_humidity_pct,
    gps_lat AS current_gps_lat, gps_lon AS current_gps_lon,
    avg(temperature_c) OVER so_far AS avg_temperature_c,
    max(temperature_c) OVER so_far AS max_temperature_c,
    min(temperature_c) OVER so_far AS min_temperature_c,
    avg(humidity_pct) OVER so_far AS avg_humidity_pct,
    count(*) FILTER (anomaly) OVER so_far AS anomaly_reading_count,
    place AS total_valid_readings,
    lead(timestamp) OVER so_far AS next_ts
FROM ${ordered_readings}
WINDOW so_far AS (PARTITION BY container_id ORDER BY place)
QUALIFY next_ts IS DISTINCT FROM timestamp
