SELECT epoch_ms(floor(snapshot_ms)::BIGINT)::DATE AS poll_date,
    count(*) AS rows_kept,
    sum(copies - 1)::BIGINT AS rows_removed,
    count(DISTINCT source_file) AS source_files
FROM (
    SELECT source_file, arg_min(snapshot_ms, run_id) AS snapshot_ms, count(*) AS copies
    FROM validated_contacts
    GROUP BY source_file, contact_idx
)
GROUP BY ALL
