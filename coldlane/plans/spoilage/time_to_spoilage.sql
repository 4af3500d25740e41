SELECT container_id, commodity_type, first_reading_ts, latest_reading_ts, hours_elapsed,
    COLUMNS('^(current|avg)_'),
    greatest(max_temperature_c - ideal_temp_max_c, ideal_temp_min_c - min_temperature_c, 0)
        AS peak_temp_deviation_c,
    anomaly_reading_count, total_valid_readings, degradation_factor, remaining_shelf_life_hours,
    spoilage_pct, risk_level
FROM ${spoilage_at_each_moment} JOIN spoilage_reference USING (commodity_type)
WHERE next_ts IS NULL
