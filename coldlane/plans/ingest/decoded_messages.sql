WITH documents AS (
    SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
        CASE WHEN payload_bytes = 0 THEN 'empty' WHEN body IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN NOT starts_with(trim(body), '{') THEN 'not_object' END AS reason,
        if(reason IS NULL, body, NULL)::JSON AS document
    FROM (SELECT *, try(decode(payload)) AS body FROM sensor_messages)
)
FROM ${json_readings}
