WITH reported AS (
    SELECT container_id, count(*) AS sent FROM raw_sensor_data GROUP BY ALL
), latest AS ${container_latest_state}, sales AS (
    SELECT container_id, count(profit) AS profits, count(profit) FILTER (is_origin) AS baselines
    FROM ${market_ranking}
    GROUP BY ALL
), loads AS (
    SELECT DISTINCT container_id, true AS is_loaded FROM container_metadata
)
SELECT container_id, coalesce(sent, 0) AS readings, commodity_type,
    CASE WHEN sent IS NULL THEN 'no_readings'
        WHEN total_valid_readings IS NULL THEN 'no_valid_readings'
        WHEN container_id NOT IN (SELECT container_id FROM ${time_to_spoilage}) THEN 'no_profile'
        WHEN is_loaded IS NULL THEN 'no_metadata' WHEN profits IS NULL THEN 'no_market'
        WHEN profits = 0 THEN 'no_profit' WHEN baselines = 0 THEN 'no_origin_baseline'
        ELSE 'covered' END AS status
FROM reported FULL JOIN loads USING (container_id)
    LEFT JOIN latest USING (container_id) LEFT JOIN sales USING (container_id)
WHERE container_id IS NOT NULL
