WITH runs AS (
    SELECT *, place = max(place) OVER (PARTITION BY container_id) AS is_last,
        place - row_number() OVER (
            PARTITION BY container_id, temperature_c, humidity_pct ORDER BY place
        ) AS run
    FROM ${ordered_readings}
)
SELECT container_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
    count(DISTINCT timestamp) AS moments, temperature_c, humidity_pct, bool_or(is_last) AS ongoing
FROM runs
GROUP BY container_id, temperature_c, humidity_pct, run
HAVING moments >= 6
