-- uses: load_warehouse
SELECT dimension, missing_value, count(*) AS facts,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM (
    SELECT 'aircraft' AS dimension, aircraft_id AS missing_value, observed_at
    FROM load_warehouse ANTI JOIN stored_aircraft USING (aircraft_id)
    UNION ALL
    SELECT 'location', region, observed_at
    FROM load_warehouse ANTI JOIN stored_locations USING (region)
)
GROUP BY ALL
