WITH observed AS (
    SELECT container_id, date_trunc('hour', timestamp) AS seen, count(*) AS seen_readings,
        avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct
    FROM ${distinct_readings}
    GROUP BY ALL
), grid AS (
    SELECT container_id,
        unnest(generate_series(min(seen), max(seen), INTERVAL 1 HOUR)) AS hour_start
    FROM observed
    GROUP BY container_id
)
SELECT grid.*, if(seen = hour_start, seen_readings, 0) AS readings, avg_temperature_c,
    avg_humidity_pct, date_diff('hour', seen, hour_start)::INTEGER AS hours_since_observed
FROM grid ASOF JOIN observed ON grid.container_id = observed.container_id AND hour_start >= seen
WHERE hours_since_observed <= 6
