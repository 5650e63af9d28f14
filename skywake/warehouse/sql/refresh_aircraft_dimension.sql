-- uses: dedupe_observations
WITH newest AS (
    SELECT acft_id AS aircraft_id,
        arg_max(registration, observed_at) AS registration,
        arg_max(type_code, observed_at) AS type_code
    FROM dedupe_observations
    GROUP BY ALL
), merged AS (
    SELECT aircraft_id,
        coalesce(newest.registration, kept.registration) AS registration,
        coalesce(newest.type_code, kept.type_code) AS type_code,
        [kept.registration, kept.type_code, kept.aircraft_type] AS earlier
    FROM newest FULL JOIN stored_aircraft AS kept USING (aircraft_id)
)
SELECT aircraft_id, registration, type_code, {aircraft_class} AS aircraft_type,
    CASE
        WHEN earlier[3] IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM [registration, type_code, aircraft_type] THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM merged
