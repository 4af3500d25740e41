SELECT container_id, count(timestamp - arrived_at) AS messages,
    median((epoch_us(timestamp) - epoch_us(arrived_at)) / 1e6) AS median_lead_seconds,
    round(median_lead_seconds / 900) / 4 + 0 AS clock_offset_hours
FROM ${decoded_messages}
WHERE container_id IS NOT NULL
GROUP BY container_id
