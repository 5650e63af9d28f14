-- uses: timed_contacts
WITH points AS (
    SELECT acft_id, observed_at, max(alt_baro) AS altitude,
        observed_at - lag(observed_at) OVER (PARTITION BY acft_id ORDER BY observed_at) AS pause
    FROM timed_contacts
    WHERE NOT on_ground
    GROUP BY acft_id, observed_at
), flown AS (
    SELECT *,
        max(observed_at) FILTER (pause IS NULL OR pause > INTERVAL 15 MINUTE)
            OVER (PARTITION BY acft_id ORDER BY observed_at) AS started_at
    FROM points
)
SELECT acft_id, started_at, max(observed_at) AS ended_at, count(*) AS observations,
    max(altitude) AS max_altitude
FROM flown
GROUP BY ALL
