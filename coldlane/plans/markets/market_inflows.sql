SELECT commodity_type, recommended_market_id, count(*) AS containers,
    count(*) FILTER (estimated_profit > 0) AS gaining_containers,
    count(*) FILTER (risk_level IN ('High', 'Critical')) AS urgent_containers,
    sum(projected_revenue) AS total_revenue, sum(projected_transport_cost) AS total_transport_cost,
    sum(estimated_profit) AS total_gain,
    count(*) / sum(count(*)) OVER (PARTITION BY commodity_type) AS commodity_share
FROM ${spoilage_arbitrage}
WHERE estimated_profit IS NOT NULL
GROUP BY commodity_type, recommended_market_id
