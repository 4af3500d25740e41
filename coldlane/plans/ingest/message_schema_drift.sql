WITH objects AS (
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, document,
        count(*) OVER (PARTITION BY arrival_date) AS that_day,
        ['timestamp', 'container_id', 'commodity_type', 'temperature_c', 'humidity_pct', 'gps_lat',
            'gps_lon', 'reading_id', 'anomaly'] AS wanted
    FROM ${decoded_messages}
    WHERE reason IS NULL
), mentions AS (
    SELECT *, unnest(list_distinct(json_keys(document) || wanted)) AS field FROM objects
)
SELECT arrival_date, field,
    CASE WHEN json_type(document, field) IS NULL THEN 'missing'
        WHEN json_type(document, field) = 'VARCHAR' THEN 'string'
        WHEN json_type(document, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(document, field)) END AS json_type,
    list_contains(wanted, field) AS expected, count(*) AS messages,
    count(*) / max(that_day) AS share
FROM mentions
GROUP BY ALL
