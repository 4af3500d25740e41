WITH judged AS (
    SELECT commodity_type, anomaly IS true AS flagged, temperature_c > 6 AS alerts,
        temperature_c BETWEEN ideal_temp_min_c AND ideal_temp_max_c AS in_band
    FROM spoilage_reference LEFT JOIN ${valid_readings} USING (commodity_type)
)
SELECT commodity_type, count(in_band) AS readings,
    count(*) FILTER (alerts AND NOT in_band) AS true_alerts,
    count(*) FILTER (alerts AND in_band) AS false_alerts,
    count(*) FILTER (NOT alerts AND NOT in_band) AS missed_excursions,
    count(*) FILTER (NOT alerts AND in_band) AS quiet_in_band,
    count(*) FILTER (flagged AND in_band) AS flagged_in_band,
    count(*) FILTER (NOT flagged AND NOT in_band) AS unflagged_excursions
FROM judged
GROUP BY ALL
