-- uses: validate_snapshots
SELECT * FROM validate_snapshots
