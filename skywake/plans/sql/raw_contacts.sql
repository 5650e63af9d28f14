-- One JSON object per contact.
-- uses: snapshot_files
SELECT file_name AS source_file, landed_at, snapshot_ms,
    (generate_subscripts(contacts, 1) - 1)::INT AS contact_idx,
    unnest(contacts) AS raw
FROM (
    SELECT *, (document ->> 'now')::DOUBLE AS snapshot_ms, document -> '$.ac[*]' AS contacts
    FROM snapshot_files
)
