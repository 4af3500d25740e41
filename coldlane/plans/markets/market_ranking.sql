WITH cargo AS ${time_to_spoilage}
SELECT container_id, profit_rank, market_id, quantity_units, is_origin, distance_km, transit_hours,
    arrival_spoilage_pct, effective_yield, revenue, transport_cost, profit
FROM ${ranked_sales}
