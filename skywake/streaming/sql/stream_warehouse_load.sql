-- uses: validate_snapshots
WITH delivered AS (
    SELECT contact.*, (landed_at AT TIME ZONE 'UTC')::DATE AS delivery
    FROM validate_snapshots AS contact JOIN raw_snapshots ON source_file = file_name
)
SELECT * RENAME (loaded_by AS loaded_on) FROM ({facts_as_delivered})
