WITH spots AS ${warm_spots}
SELECT hour, a.container_id AS container_a, b.container_id AS container_b
FROM spots a JOIN spots b USING (hour)
WHERE sin(radians(b.gps_lat - a.gps_lat) / 2) ^ 2
    + cos(radians(a.gps_lat)) * cos(radians(b.gps_lat))
        * sin(radians(b.gps_lon - a.gps_lon) / 2) ^ 2 <= sin(25 / (2 * 6371)) ^ 2
