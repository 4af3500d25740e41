SELECT reading_id, count(*) AS row_count,
    count(DISTINCT (container_id, timestamp)) AS distinct_readings,
    count(DISTINCT container_id) AS containers,
    if(distinct_readings = 1, 'replay', 'collision') AS cause
FROM raw_sensor_data
WHERE reading_id IS NOT NULL
GROUP BY reading_id
HAVING row_count > 1
