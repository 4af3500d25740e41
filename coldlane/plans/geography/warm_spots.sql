SELECT container_id, date_trunc('hour', timestamp) AS hour, gps_lat, gps_lon
FROM ${judged_readings}
WHERE abs(gps_lat) <= 90 AND abs(gps_lon) <= 180 AND temperature_c > ideal_temp_max_c
QUALIFY row_number() OVER (
    PARTITION BY container_id, hour ORDER BY timestamp DESC, gps_lat DESC, gps_lon DESC
) = 1
