SELECT timestamp::DATE AS reading_date, commodity_type,
    avg(temperature_c) FILTER (isfinite(temperature_c)) AS avg_temperature,
    avg(humidity_pct) FILTER (isfinite(humidity_pct)) AS avg_humidity,
    count(*) AS total_readings, count(*) FILTER (anomaly) AS anomalies,
    bool_or((timestamp::DATE IN (SELECT timestamp::DATE FROM ${resumable_ingest})) IS true)
        AS refreshed
FROM ${replay_ingest}
WHERE timestamp IS NOT NULL
GROUP BY ALL
