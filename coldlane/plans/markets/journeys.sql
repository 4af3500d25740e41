-- Each row of a relation named cargo with every market for it, and the great-circle distance.
SELECT cargo.*, market.* EXCLUDE (commodity_type),
    2 * 6371 * asin(sqrt(
        sin(radians(gps_lat - current_gps_lat) / 2) ^ 2
        + cos(radians(current_gps_lat)) * cos(radians(gps_lat))
            * sin(radians(gps_lon - current_gps_lon) / 2) ^ 2
    )) AS distance_km,
    if(avg_transport_speed_kmh <> 0, distance_km / avg_transport_speed_kmh, NULL) AS transit_hours
FROM cargo JOIN market_price_data market USING (commodity_type)
