SELECT file_name, landed_at::DATE AS added_on, octet_length(payload) AS size_bytes,
    sha256(payload) AS sha256,
    first(file_name) OVER (PARTITION BY payload ORDER BY landed_at, file_name) AS first_file
FROM raw_snapshots
WHERE contains(file_name, 'aircraft_')
