SELECT *, temperature_c NOT BETWEEN ideal_temp_min_c AND ideal_temp_max_c AS outside
FROM ${distinct_readings} JOIN spoilage_reference USING (commodity_type)
