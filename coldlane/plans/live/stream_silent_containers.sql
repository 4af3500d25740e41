SELECT container_id, timezone('UTC', max(arrived_at)) AS last_heard_at,
    ((SELECT epoch_us(max(arrived_at)) FROM sensor_messages) - epoch_us(max(arrived_at))) / 3.6e9
        AS silent_hours,
    timezone('UTC', max(timestamp)) AS last_reading_ts, count(*) AS messages
FROM ${decoded_messages}
WHERE container_id IS NOT NULL
GROUP BY container_id
HAVING silent_hours > 6
