WITH points AS (
    SELECT container_id, commodity_type, timestamp, temperature_c,
        (epoch_us(timestamp) - epoch_us(latest_reading_ts)) / 3.6e9 AS hours
    FROM ${valid_readings} JOIN ${container_latest_state} USING (container_id, commodity_type)
), fits AS (
    SELECT container_id, commodity_type, count(*) AS readings,
        regr_slope(temperature_c, hours) AS slope_c_per_hour,
        regr_intercept(temperature_c, hours) AS fitted_temperature_c
    FROM points
    GROUP BY ALL
    HAVING count(DISTINCT timestamp) >= 6
)
SELECT fits.*, if(slope_c_per_hour > 0.001 AND ideal_temp_max_c IS NOT NULL,
    greatest((ideal_temp_max_c - fitted_temperature_c) / slope_c_per_hour, 0), NULL
) AS hours_to_limit
FROM fits LEFT JOIN spoilage_reference USING (commodity_type)
