SELECT *,
    2 * 6371 * asin(sqrt(
        sin(radians(gps_lat - lag(gps_lat) OVER track) / 2) ^ 2
        + cos(radians(lag(gps_lat) OVER track)) * cos(radians(gps_lat))
            * sin(radians(gps_lon - lag(gps_lon) OVER track) / 2) ^ 2
    )) AS step_km,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER track)) / 3.6e9 AS step_hours,
    (step_km > 250) IS true AS is_jump
FROM ${position_fixes}
WINDOW track AS (
    PARTITION BY container_id ORDER BY timestamp, reading_id NULLS FIRST, gps_lat, gps_lon
)
