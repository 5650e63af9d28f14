-- uses: snapshot_files
SELECT file_name, status, size_bytes,
    (document ->> 'now')::DOUBLE AS snapshot_ms,
    json_array_length(document, '$.ac')::BIGINT AS contacts
FROM snapshot_files
