WITH quotes AS (
    SELECT commodity AS commodity_type, first(city ORDER BY price DESC, city) AS best_city,
        max(price) AS best_price, count(DISTINCT city) AS quoted_cities
    FROM city_prices
    WHERE city IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT container_id, quotes.*, best_price * (1 - spoilage_pct / 100) AS price_after_spoilage
FROM ${container_latest_state} JOIN quotes USING (commodity_type)
    LEFT JOIN ${time_to_spoilage} USING (container_id)
