-- uses: transform_tracks
WITH distress AS (
    SELECT *,
        observed_at - lag(observed_at) OVER (PARTITION BY acft_id ORDER BY observed_at) AS pause
    FROM transform_tracks
    WHERE squawk IN ('7500', '7600', '7700') OR emergency NOT IN ('', 'none')
), episodes AS (
    SELECT *,
        max(observed_at) FILTER (pause IS NULL OR pause > INTERVAL 15 MINUTE)
            OVER (PARTITION BY acft_id ORDER BY observed_at) AS started_at
    FROM distress
)
SELECT acft_id, started_at, max(observed_at) AS ended_at, count(*) AS observations,
    arg_min_null(squawk, observed_at) AS squawk,
    arg_min_null(emergency, observed_at) AS emergency,
    arg_min(region, observed_at) AS region
FROM episodes
GROUP BY acft_id, started_at
