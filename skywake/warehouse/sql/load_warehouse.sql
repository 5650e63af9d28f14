-- uses: clean_facts
SELECT * FROM clean_facts ANTI JOIN stored_activity USING (aircraft_id, observed_at)
UNION ALL BY NAME
SELECT * REPLACE (observed_at AT TIME ZONE 'UTC' AS observed_at) FROM stored_activity
