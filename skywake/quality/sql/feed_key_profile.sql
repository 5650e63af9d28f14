-- uses: raw_contacts
WITH entries AS (
    SELECT source_file, landed_at AT TIME ZONE 'UTC' AS landed,
        unnest(json_keys(raw)) AS json_key, lower(unnest(json_type(raw, '$.*'))) AS kind
    FROM raw_contacts
)
SELECT json_key,
    CASE
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        WHEN kind = 'varchar' THEN 'string'
        ELSE kind
    END AS json_type,
    count(*) AS contacts,
    count(DISTINCT source_file) AS files,
    min(landed) AS first_landed_at,
    max(landed) AS last_landed_at
FROM entries
GROUP BY ALL
