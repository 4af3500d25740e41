-- Each row of a relation named documents, with the reading in its JSON column, document.
SELECT *,
    try_cast(regexp_replace(document ->> 'timestamp', '^(\S+ [\d:]+)$', '\1+00') AS TIMESTAMPTZ)
        AS timestamp,
    document ->> 'container_id' AS container_id,
    document ->> 'commodity_type' AS commodity_type,
    try_cast(document ->> 'temperature_c' AS DOUBLE) AS temperature_c,
    try_cast(document ->> 'humidity_pct' AS DOUBLE) AS humidity_pct,
    try_cast(document ->> 'gps_lat' AS DOUBLE) AS gps_lat,
    try_cast(document ->> 'gps_lon' AS DOUBLE) AS gps_lon,
    document ->> 'reading_id' AS reading_id,
    try_cast(document ->> 'anomaly' AS BOOLEAN) AS anomaly
FROM documents
