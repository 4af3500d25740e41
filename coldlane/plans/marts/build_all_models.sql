SELECT 'stg_sensor_data' AS relation, 'view' AS kind, count(*) AS row_count, count(*) AS readings
FROM ${stg_sensor_data}
UNION ALL
SELECT 'sensor_clean', 'view', count(*), count(*) FROM ${sensor_clean}
UNION ALL
SELECT 'mart_commodity_summary', 'table', count(*), coalesce(sum(total_readings), 0)::BIGINT
FROM ${mart_commodity_summary}
UNION ALL
SELECT 'mart_container_history', 'table', count(*), coalesce(sum(total_readings), 0)::BIGINT
FROM ${mart_container_history}
UNION ALL
SELECT 'mart_sensor_pricing', 'table', count(*), count(*) FROM ${mart_sensor_pricing}
