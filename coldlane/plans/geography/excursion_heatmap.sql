WITH cells AS (
    SELECT if(gps_lat = 90, 89, floor(gps_lat))::INTEGER AS cell_lat,
        if(gps_lon = 180, -180, floor(gps_lon))::INTEGER AS cell_lon, count(*) AS readings,
        count(DISTINCT container_id) AS containers, count(*) FILTER (outside) AS excursions
    FROM ${judged_readings}
    WHERE abs(gps_lat) <= 90 AND abs(gps_lon) <= 180
    GROUP BY ALL
)
SELECT cells.*, sum(near.excursions) / sum(near.readings) AS smoothed_share
FROM cells JOIN cells near
    ON abs(cells.cell_lat - near.cell_lat) <= 1
    AND abs(cells.cell_lon - near.cell_lon) IN (0, 1, 359)
GROUP BY ALL
