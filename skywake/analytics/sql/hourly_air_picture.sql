-- uses: dedupe_observations
WITH recent AS (
    SELECT *, date_trunc('hour', observed_at + INTERVAL 15 MINUTE) AS picture_at
    FROM dedupe_observations
    WHERE observed_at <= picture_at
)
SELECT picture_at, acft_id, max(recent.observed_at) AS observed_at,
    arg_max(COLUMNS(['lat', 'lon', 'on_ground']), recent.observed_at),
    arg_max(COLUMNS(['alt_baro', 'gs', 'heading']), recent.observed_at)
FROM recent
GROUP BY picture_at, acft_id
