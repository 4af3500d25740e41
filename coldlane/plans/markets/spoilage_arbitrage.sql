WITH cargo AS ${time_to_spoilage}
SELECT container_id, risk_level, spoilage_pct, market_name AS recommended_market,
    round(profit - origin_profit, 2) AS estimated_profit, commodity_type,
    market_id AS recommended_market_id, round(distance_km, 1) AS distance_to_market_km,
    round(transit_hours, 1) AS transit_hours,
    round(arrival_spoilage_pct, 2) AS projected_spoilage_pct_at_arrival,
    round(effective_yield, 3) AS effective_yield, round(revenue, 2) AS projected_revenue,
    round(transport_cost, 2) AS projected_transport_cost,
    round(profit, 2) AS recommended_market_profit, round(origin_profit, 2) AS origin_sell_now_profit
FROM ${ranked_sales}
WHERE profit_rank = 1
ORDER BY estimated_profit DESC NULLS LAST, container_id
