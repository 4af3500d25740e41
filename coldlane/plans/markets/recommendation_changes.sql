WITH current_choice AS ${spoilage_arbitrage}, next_choice AS (
    WITH market_price_data AS (
        SELECT fields[1] AS market_id, fields[2] AS market_name, fields[3] AS commodity_type,
            try_cast(fields[4] AS DOUBLE) AS price_per_unit,
            try_cast(fields[5] AS DOUBLE) AS avg_transport_speed_kmh,
            try_cast(fields[6] AS DOUBLE) AS transport_cost_per_unit_per_km,
            try_cast(fields[7] AS DOUBLE) AS gps_lat, try_cast(fields[8] AS DOUBLE) AS gps_lon
        FROM (WITH files AS (FROM price_files) FROM ${csv_fields})
        WHERE file_name = 'market_price_data.csv' AND len(fields) = 8
    )
    FROM ${spoilage_arbitrage}
)
SELECT container_id,
    CASE WHEN was.container_id IS NULL THEN 'added' WHEN will.container_id IS NULL THEN 'removed'
        WHEN was.recommended_market_id IS DISTINCT FROM will.recommended_market_id
        THEN 'redirected' END AS change,
    was.recommended_market_id AS old_market_id, will.recommended_market_id AS new_market_id,
    was.recommended_market_profit AS old_profit, will.recommended_market_profit AS new_profit
FROM current_choice was FULL JOIN next_choice will USING (container_id)
WHERE change IS NOT NULL
