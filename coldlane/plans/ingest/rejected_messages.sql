SELECT topic_partition, message_offset, timezone('UTC', arrived_at) AS arrived_at, reason,
    payload_bytes
FROM ${decoded_messages}
WHERE reason IS NOT NULL
