WITH valued AS (
    SELECT commodity_type, risk_level, spoilage_pct,
        (SELECT max(quantity_units) FROM container_metadata WHERE container_id = cargo.container_id)
        * (SELECT avg(price_per_unit) FROM market_price_data
            WHERE commodity_type = cargo.commodity_type) AS worth
    FROM ${time_to_spoilage} cargo
)
SELECT ['risk', 'commodity', NULL, 'fleet'][1 + grouping(commodity_type, risk_level)] AS scope,
    commodity_type, risk_level, count(*) AS containers,
    count(*) - count(worth) AS unvalued_containers, coalesce(sum(worth), 0) AS cargo_value,
    coalesce(sum(worth * spoilage_pct / 100), 0) AS spoiled_value
FROM valued
GROUP BY ROLLUP (commodity_type, risk_level)
HAVING count(*) > 0
