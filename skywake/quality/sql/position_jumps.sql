-- uses: dedupe_observations
WITH legs AS (
    SELECT *, lag(observed_at) OVER track AS previous_at,
        lag(lat) OVER track AS other_lat, lag(lon) OVER track AS other_lon
    FROM dedupe_observations
    WHERE position_source = 'exact'
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
)
SELECT acft_id, observed_at, previous_at, {distance_to_other} AS distance_nm,
    distance_nm * 3600000 / date_diff('ms', previous_at, observed_at) AS implied_knots
FROM legs
WHERE previous_at IS NOT NULL AND distance_nm > 5 AND implied_knots > 2000
