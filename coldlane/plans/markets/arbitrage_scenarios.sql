WITH dearer AS (
    SELECT * REPLACE (2 * transport_cost_per_unit_per_km AS transport_cost_per_unit_per_km)
    FROM market_price_data
), scenarios AS (
    SELECT *, 1 AS freight_factor FROM ${delayed_recommendations}
    UNION ALL
    (WITH market_price_data AS (FROM dearer) SELECT *, 2 FROM ${delayed_recommendations})
)
SELECT container_id, delay_hours, freight_factor, spoilage_pct, risk_level, recommended_market_id,
    recommended_market_profit,
    recommended_market_id IS DISTINCT FROM first_value(recommended_market_id) OVER (
        PARTITION BY container_id ORDER BY delay_hours, freight_factor
    ) AS market_changed
FROM scenarios
