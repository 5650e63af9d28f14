-- uses: validate_snapshots
WITH validated_contacts AS (
    SELECT *, 'new' AS run_id FROM validate_snapshots
)
SELECT * FROM ({clean_facts}) JOIN ({first_seen_aircraft}) USING (aircraft_id)
