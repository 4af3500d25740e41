WITH track AS (
    SELECT *, row_number() OVER in_order AS place, lead(timestamp) OVER in_order AS next_ts
    FROM (SELECT DISTINCT * EXCLUDE (reading_id) FROM ${position_fixes})
    WINDOW in_order AS (PARTITION BY container_id ORDER BY timestamp, gps_lat, gps_lon)
), inside AS (
    SELECT *, place - row_number() OVER (PARTITION BY container_id, lane ORDER BY place) AS visit
    FROM track JOIN shipping_lanes
        ON gps_lat BETWEEN lat_min AND lat_max AND gps_lon BETWEEN lon_min AND lon_max
)
SELECT container_id, lane,
    row_number() OVER (PARTITION BY container_id, lane ORDER BY visit) AS visit_no,
    min(timestamp) AS entered_ts, max(timestamp) AS last_inside_ts,
    last(next_ts ORDER BY place) AS left_ts,
    (epoch_us(last_inside_ts) - epoch_us(entered_ts)) / 3.6e9 AS dwell_hours, count(*) AS fixes
FROM inside
GROUP BY container_id, lane, visit
