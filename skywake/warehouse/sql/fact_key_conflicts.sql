-- uses: timed_contacts
WITH incoming AS (
    SELECT acft_id AS aircraft_id, observed_at, count(*) AS incoming_rows,
        count(DISTINCT (lat, lon, alt_baro, gs, heading, on_ground)) AS variants
    FROM timed_contacts
    GROUP BY ALL
)
SELECT aircraft_id, incoming.observed_at, count(region) AS stored_rows, incoming_rows, variants
FROM incoming LEFT JOIN stored_activity USING (aircraft_id, observed_at)
GROUP BY ALL
HAVING stored_rows + incoming_rows > 1
