WITH cargo AS (
    SELECT *, greatest(remaining_shelf_life_hours - hours_elapsed, 0) AS hours_left
    FROM ${time_to_spoilage}
    WHERE remaining_shelf_life_hours > 0
), reach AS (
    SELECT container_id,
        count(DISTINCT market_id) FILTER (transit_hours <= hours_left) AS reachable,
        first(market_id ORDER BY transit_hours, market_id) AS fastest_market_id,
        min(transit_hours) AS fastest_transit_hours
    FROM ${journeys}
    WHERE market_id IS NOT NULL AND avg_transport_speed_kmh > 0 AND distance_km IS NOT NULL
    GROUP BY ALL
)
SELECT container_id, risk_level, hours_left, coalesce(reachable, 0) AS reachable_markets,
    fastest_market_id, fastest_transit_hours
FROM cargo LEFT JOIN reach USING (container_id)
