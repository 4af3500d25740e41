WITH entries (table_name, first_key, second_key, is_incomplete, entry) AS (
    SELECT 'commodity_prices', commodity_type, NULL, commodity_type IS NULL, to_json(listed)
    FROM commodity_prices listed
    UNION ALL
    SELECT 'city_prices', city, commodity, (city || commodity) IS NULL, to_json(listed)
    FROM city_prices listed
    UNION ALL
    SELECT 'container_metadata', container_id, NULL, container_id IS NULL, to_json(listed)
    FROM container_metadata listed
    UNION ALL
    SELECT 'market_price_data', market_id, commodity_type, (market_id || commodity_type) IS NULL,
        to_json(listed)
    FROM market_price_data listed
)
SELECT table_name, first_key, second_key,
    CASE WHEN is_incomplete THEN 'null_key' WHEN count(DISTINCT entry) = 1 THEN 'repeated'
        ELSE 'conflicting' END AS problem,
    count(*) AS row_count, count(DISTINCT entry) AS distinct_rows
FROM entries
GROUP BY table_name, first_key, second_key, is_incomplete
HAVING is_incomplete OR row_count > 1
