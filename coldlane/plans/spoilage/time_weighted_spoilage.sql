WITH spells AS (
    SELECT container_id, base_shelf_life_hours,
        coalesce(epoch_us(lead(timestamp) OVER (PARTITION BY container_id ORDER BY place))
            - epoch_us(timestamp), 0) / 3.6e9 AS hours,
        greatest(temperature_c - ideal_temp_max_c, ideal_temp_min_c - temperature_c, 0) AS degrees,
        1 + degrees * temp_spoilage_rate_per_degree + humidity_spoilage_rate_per_pct * greatest(
            humidity_pct - ideal_humidity_max_pct, ideal_humidity_min_pct - humidity_pct, 0
        ) AS factor
    FROM ${ordered_readings} JOIN spoilage_reference USING (commodity_type)
    WHERE base_shelf_life_hours > 0
        AND temp_spoilage_rate_per_degree + humidity_spoilage_rate_per_pct IS NOT NULL
)
SELECT container_id, sum(hours) AS hours_observed,
    sum(if(degrees > 0, hours, 0)) AS hours_out_of_band, sum(hours * degrees) AS degree_hours,
    least(sum(100 * hours * factor / base_shelf_life_hours), 100) AS spoilage_pct
FROM spells
GROUP BY ALL
