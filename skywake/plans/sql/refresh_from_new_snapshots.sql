-- uses: validate_snapshots
WITH all_runs AS (
    SELECT * FROM validated_contacts
    UNION ALL BY NAME
    SELECT *, 'new' AS run_id FROM validate_snapshots
), new_keys AS (
    SELECT acft_id AS aircraft_id, epoch_ms(floor(observed_ms)::BIGINT) AS observed_at
    FROM validate_snapshots
)
SELECT *
FROM (WITH validated_contacts AS (SELECT * FROM all_runs) SELECT * FROM ({clean_facts}))
SEMI JOIN new_keys USING (aircraft_id, observed_at)
ANTI JOIN stored_activity USING (aircraft_id, observed_at)
