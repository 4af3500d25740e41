WITH files AS (FROM price_files), layouts (file_name, width, place_at, name_at) AS (
    VALUES ('commodity_prices.csv', 2, NULL, 1), ('city_prices.csv', 3, 1, 2),
        ('market_price_data.csv', 8, 1, 3)
)
SELECT file_name[:-5] AS price_list, fields[place_at] AS place, fields[name_at] AS commodity_type,
    try_cast(fields[name_at + 1] AS DOUBLE) AS price
FROM ${csv_fields} JOIN layouts USING (file_name)
WHERE len(fields) = width
