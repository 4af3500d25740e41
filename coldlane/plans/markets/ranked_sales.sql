-- Every way to sell each row of a relation named cargo, priced and ranked.
WITH sales AS (
    SELECT *, coalesce(market_id = origin_market_id, false) AS is_origin,
        if(remaining_shelf_life_hours <> 0 AND transit_hours IS NOT NULL,
            least(spoilage_pct + 100 * transit_hours / remaining_shelf_life_hours, 100),
            NULL) AS arrival_spoilage_pct,
        1 - arrival_spoilage_pct / 100 AS effective_yield,
        price_per_unit * effective_yield * quantity_units AS revenue,
        distance_km * transport_cost_per_unit_per_km * quantity_units AS transport_cost,
        revenue - transport_cost AS profit
    FROM ${journeys} JOIN container_metadata USING (container_id)
)
SELECT *,
    coalesce(max(profit) FILTER (is_origin) OVER same_cargo, 0) AS origin_profit,
    row_number() OVER (
        same_cargo ORDER BY profit DESC, market_id, market_name, price_per_unit,
            avg_transport_speed_kmh, transport_cost_per_unit_per_km, gps_lat, gps_lon,
            quantity_units, is_origin DESC
    )::INTEGER AS profit_rank
FROM sales
WINDOW same_cargo AS (PARTITION BY container_id, latest_reading_ts, hours_elapsed)
