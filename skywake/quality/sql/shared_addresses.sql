-- uses: dedupe_observations
WITH registered AS (
    SELECT *, lag(registration) OVER (PARTITION BY acft_id ORDER BY observed_at) AS previous
    FROM dedupe_observations
    WHERE registration <> ''
)
SELECT acft_id, count(DISTINCT registration) AS registrations, count(*) AS observations,
    count(*) FILTER (registration <> previous) AS switches, switches >= registrations AS is_shared
FROM registered
GROUP BY acft_id
HAVING registrations > 1
