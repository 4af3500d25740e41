SELECT topic_partition, message_offset, container_id, commodity_type,
    timezone('UTC', timestamp) AS timestamp, temperature_c,
    (SELECT max(price_per_kg) FROM commodity_prices WHERE commodity_type = message.commodity_type)
        AS price_per_kg,
    temperature_c > ideal_temp_max_c AS above_band
FROM ${decoded_messages} message LEFT JOIN spoilage_reference USING (commodity_type)
WHERE temperature_c > 6
