WITH intervals AS (
    SELECT container_id, timestamp AS gap_start,
        lead(timestamp) OVER (PARTITION BY container_id ORDER BY timestamp) AS gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
    FROM (SELECT DISTINCT container_id, timestamp FROM ${stg_sensor_data})
    WHERE container_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT *, median(gap_hours) OVER (PARTITION BY container_id) AS usual_interval_hours
FROM intervals
QUALIFY gap_hours > 6
