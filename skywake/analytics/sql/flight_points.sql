-- The airborne clean rows, each with the start of its flight.
-- uses: transform_tracks
WITH marked AS (
    SELECT *,
        observed_at - lag(observed_at) OVER (PARTITION BY acft_id ORDER BY observed_at) AS pause
    FROM transform_tracks
    WHERE NOT on_ground
)
SELECT *,
    max(observed_at) FILTER (pause IS NULL OR pause > INTERVAL 15 MINUTE)
        OVER (PARTITION BY acft_id ORDER BY observed_at) AS started_at
FROM marked
