SELECT container_id, timestamp, reading_id, gps_lat, gps_lon, lane
FROM ${stg_sensor_data} LEFT JOIN shipping_lanes
    ON gps_lat BETWEEN lat_min AND lat_max AND gps_lon BETWEEN lon_min AND lon_max
