WITH pieces AS (
    SELECT file_name, unnest(try_cast(content AS JSON) ->> '$[*]') AS piece
    FROM export_files
    WHERE ends_with(file_name, '.json')
    UNION ALL
    SELECT file_name, unnest(string_split(content, chr(10)))
    FROM export_files
    WHERE ends_with(file_name, '.jsonl')
), documents AS (
    SELECT file_name, try_cast(piece AS JSON) AS document
    FROM pieces
    WHERE json_type(document) = 'OBJECT'
)
SELECT * EXCLUDE (document) REPLACE (timezone('UTC', timestamp) AS timestamp) FROM ${json_readings}
