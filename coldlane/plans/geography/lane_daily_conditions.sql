SELECT lane, commodity_type, timestamp::DATE AS reading_date, count(*) AS readings,
    count(DISTINCT container_id) AS containers, count(*) FILTER (outside) AS excursion_readings,
    count(DISTINCT container_id) FILTER (outside) AS excursion_containers,
    avg((NOT outside)::INTEGER) AS in_band_share, avg(temperature_c) AS avg_temperature_c
FROM ${judged_readings} LEFT JOIN shipping_lanes
    ON gps_lat BETWEEN lat_min AND lat_max AND gps_lon BETWEEN lon_min AND lon_max
GROUP BY ALL
