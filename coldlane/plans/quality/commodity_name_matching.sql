-- levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
WITH spellings AS (
    SELECT commodity_type, count(*) AS readings
    FROM raw_sensor_data
    WHERE commodity_type IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT spellings.commodity_type, profile.commodity_type AS suggested_name,
        trim(lower(nfc_normalize(spellings.commodity_type)), ' ') AS written,
        trim(lower(nfc_normalize(profile.commodity_type)), ' ') AS listed,
        list_distinct(string_split(listed, '')) AS alphabet
    FROM spellings, spoilage_reference profile
), suggestions AS (
    SELECT commodity_type, suggested_name, levenshtein(
        array_to_string([chr(48 + coalesce(list_position(alphabet, letter), 0))
            FOR letter IN string_split(written, '')], ''),
        array_to_string([chr(48 + list_position(alphabet, letter))
            FOR letter IN string_split(listed, '')], '')
    )::INTEGER AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY commodity_type
        ORDER BY edit_distance, suggested_name <> commodity_type, suggested_name
    ) = 1
)
SELECT commodity_type, readings,
    (commodity_type IN (SELECT commodity_type FROM spoilage_reference)) IS true AS has_profile,
    (commodity_type IN (SELECT commodity_type FROM commodity_prices)) IS true AS has_price,
    (commodity_type IN (SELECT commodity_type FROM market_price_data)) IS true AS has_market,
    suggested_name, edit_distance
FROM spellings LEFT JOIN suggestions USING (commodity_type)
