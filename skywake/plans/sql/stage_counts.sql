-- uses: snapshot_file_audit, rejected_contacts, validate_snapshots, raw_to_warehouse
SELECT
    count(*) FILTER (status = 'ignored') AS files_ignored,
    count(*) FILTER (status = 'read') AS files_read,
    count(*) FILTER (status LIKE 'bad%') AS files_failed,
    coalesce(sum(contacts), 0)::BIGINT AS contacts,
    (SELECT count(*) FROM rejected_contacts) AS rejected,
    (SELECT count(*) FROM validate_snapshots) AS accepted,
    (SELECT count(*) FROM raw_to_warehouse) AS clean_rows,
    (
        SELECT count(*)
        FROM raw_to_warehouse ANTI JOIN stored_activity USING (aircraft_id, observed_at)
    ) AS facts_added,
    (
        SELECT count(DISTINCT aircraft_id)
        FROM raw_to_warehouse ANTI JOIN stored_aircraft USING (aircraft_id)
    ) AS aircraft_added,
    (
        SELECT count(DISTINCT region)
        FROM raw_to_warehouse ANTI JOIN stored_locations USING (region)
    ) AS regions_added
FROM snapshot_file_audit
