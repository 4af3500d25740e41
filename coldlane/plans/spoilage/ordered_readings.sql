-- Valid readings with their place in their container's order.
SELECT *, row_number() OVER (
    PARTITION BY container_id
    ORDER BY timestamp, reading_id NULLS FIRST, commodity_type NULLS FIRST, temperature_c,
        humidity_pct, gps_lat NULLS FIRST, gps_lon NULLS FIRST, anomaly NULLS FIRST
) AS place
FROM ${valid_readings}
