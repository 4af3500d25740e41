WITH raw_sensor_data AS (FROM raw_sensor_data_live), marked AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY container_id ORDER BY timestamp)
        > INTERVAL 4 HOUR AS opens
    FROM ${band_excursions}
    WHERE temp_deviation_c > 0
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY container_id ORDER BY timestamp) AS chain
    FROM marked
)
SELECT container_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS readings,
    max(temp_deviation_c) AS peak_deviation_c
FROM numbered
GROUP BY container_id, chain
