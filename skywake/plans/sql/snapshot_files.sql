-- Every landed file with its status, and the JSON document of those that can be read.
WITH decoded AS (
    SELECT file_name, landed_at, octet_length(payload) AS size_bytes, try(decode(payload)) AS body
    FROM raw_snapshots
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM decoded
), judged AS (
    SELECT *,
        CASE
            WHEN NOT contains(file_name, 'aircraft_') OR size_bytes = 0 THEN 'ignored'
            WHEN body IS NULL THEN 'bad_encoding'
            WHEN json_type(document, '$.now') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(document, '$.ac') = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(document, '$.ac[*]')) THEN 'read'
            ELSE 'bad_content'
        END AS status
    FROM parsed
)
SELECT file_name, landed_at, status, size_bytes, if(status = 'read', document, NULL) AS document
FROM judged
