WITH marked AS (
    SELECT *, commodity_type IS DISTINCT FROM
        lag(commodity_type) OVER (PARTITION BY container_id ORDER BY place) AS opens
    FROM ${ordered_readings}
    WHERE commodity_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY container_id ORDER BY place) AS load_no
    FROM marked
), exposure AS (
    SELECT container_id, load_no, commodity_type, min(timestamp) AS first_reading_ts,
        max(timestamp) AS latest_reading_ts, count(*) AS readings,
        avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
        (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3.6e9 AS hours_elapsed
    FROM numbered
    GROUP BY ALL
)
SELECT exposure.* EXCLUDE (hours_elapsed), spoilage_pct, risk_level
FROM exposure LEFT JOIN ${scored_exposure} USING (container_id, load_no)
