WITH judged AS (
    SELECT container_id, timestamp, place,
        CASE WHEN temperature_c > ideal_temp_max_c THEN 'warm'
            WHEN temperature_c < ideal_temp_min_c THEN 'cold' END AS direction,
        greatest(temperature_c - ideal_temp_max_c, ideal_temp_min_c - temperature_c) AS beyond,
        direction IS DISTINCT FROM lag(direction) OVER in_order AS opens,
        lead(timestamp) OVER in_order AS next_ts
    FROM ${distinct_readings} JOIN spoilage_reference USING (commodity_type)
    WINDOW in_order AS (PARTITION BY container_id ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY container_id ORDER BY place) AS episode_no
    FROM judged
    WHERE direction IS NOT NULL
)
SELECT container_id, episode_no, direction, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
    last(next_ts ORDER BY place) AS next_ts, count(*) AS readings, max(beyond) AS peak_deviation_c
FROM numbered
GROUP BY ALL
