WITH raw_sensor_data AS (FROM raw_sensor_data_live)
SELECT container_id, commodity_type, first_reading_ts, latest_reading_ts, current_temperature_c,
    avg_temperature_c, peak_temp_deviation_c, total_valid_readings, remaining_shelf_life_hours,
    spoilage_pct, risk_level
FROM ${time_to_spoilage}
