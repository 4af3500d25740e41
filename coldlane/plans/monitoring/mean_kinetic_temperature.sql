WITH measured AS (
    SELECT *, if(temperature_c NOT IN (-99.9, 120) AND temperature_c > -273.15, temperature_c, NULL)
        AS degrees
    FROM ${distinct_readings}
), weighted AS (
    SELECT *, if(degrees IS NULL, NULL, date_trunc('hour', timestamp)) AS hour,
        1 / count(*) OVER (PARTITION BY container_id, commodity_type, hour) AS weight
    FROM measured
)
SELECT container_id, commodity_type, count(DISTINCT hour) AS observed_hours,
    count(*) - count(degrees) AS fault_readings,
    sum(weight * degrees) / observed_hours AS avg_temperature_c,
    10000 / -ln(sum(weight * exp(-10000 / (degrees + 273.15))) / observed_hours) - 273.15
        AS mean_kinetic_c,
    round(mean_kinetic_c, 6) > max(ideal_temp_max_c) AS above_band
FROM weighted LEFT JOIN spoilage_reference USING (commodity_type)
GROUP BY container_id, commodity_type
