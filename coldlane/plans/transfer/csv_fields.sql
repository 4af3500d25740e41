-- The fields of each line after the header, for the CSV files in a relation named files.
SELECT * EXCLUDE (content, line), [
    nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (
    SELECT *, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM files
    WHERE ends_with(file_name, '.csv')
)
WHERE line <> ''
