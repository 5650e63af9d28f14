WITH delivered AS (SELECT *, run_id AS delivery FROM validated_contacts)
SELECT * RENAME (loaded_by AS loaded_run) FROM ({facts_as_delivered})
