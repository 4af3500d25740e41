WITH grown AS (FROM raw_sensor_data UNION FROM ${topic_readings})
SELECT container_id, risk_level, spoilage_pct, recommended_market, estimated_profit,
    recommended_market_id, recommended_market_profit
FROM (WITH raw_sensor_data AS (FROM grown) FROM ${spoilage_arbitrage})
