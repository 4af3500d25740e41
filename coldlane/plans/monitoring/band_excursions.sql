SELECT container_id, timestamp, reading_id, commodity_type, temperature_c, humidity_pct,
    greatest(temperature_c - ideal_temp_max_c, ideal_temp_min_c - temperature_c, 0)
        AS temp_deviation_c,
    greatest(humidity_pct - ideal_humidity_max_pct, ideal_humidity_min_pct - humidity_pct, 0)
        AS humidity_deviation_pct
FROM ${valid_readings} JOIN spoilage_reference USING (commodity_type)
WHERE temp_deviation_c > 0 OR humidity_deviation_pct > 0
