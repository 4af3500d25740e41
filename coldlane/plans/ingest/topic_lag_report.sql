SELECT topic_partition, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS messages,
    max(message_offset) - min(message_offset) + 1 - count(*) AS skipped_offsets,
    count(*) - count(delay) AS untimed_messages, count(*) FILTER (delay > 3600) AS late_messages,
    count(*) FILTER (delay < 0) AS early_messages, median(delay) AS median_lag_seconds,
    max(delay) AS max_lag_seconds
FROM (
    SELECT *, (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay FROM ${decoded_messages}
)
GROUP BY ALL
