-- The spoilage model over a relation named exposure, which the including statement defines.
SELECT exposure.*,
    greatest(avg_temperature_c - ideal_temp_max_c, ideal_temp_min_c - avg_temperature_c, 0)
        AS avg_temp_deviation_c,
    greatest(avg_humidity_pct - ideal_humidity_max_pct,
        ideal_humidity_min_pct - avg_humidity_pct, 0) AS avg_humidity_deviation_pct,
    1 + avg_temp_deviation_c * temp_spoilage_rate_per_degree
        + avg_humidity_deviation_pct * humidity_spoilage_rate_per_pct AS degradation_factor,
    round(base_shelf_life_hours / degradation_factor, 1) AS remaining_shelf_life_hours,
    if(base_shelf_life_hours * degradation_factor <> 0,
        least(round(100 * hours_elapsed / (base_shelf_life_hours / degradation_factor), 2), 100),
        0) AS spoilage_pct,
    CASE WHEN spoilage_pct < 40 THEN 'Low' WHEN spoilage_pct < 70 THEN 'Medium'
        WHEN spoilage_pct < 90 THEN 'High' ELSE 'Critical' END AS risk_level
FROM exposure JOIN spoilage_reference USING (commodity_type)
