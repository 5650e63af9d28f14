-- uses: matching_observations, transform_tracks
WITH tankers AS (
    SELECT acft_id FROM transform_tracks
    WHERE type_code IS NOT NULL
    GROUP BY acft_id
    HAVING arg_max(aircraft_type, observed_at) = 'tanker'
), accompanied AS (
    SELECT acft_id, other_id, observed_at, lat, lon, alt_baro, min(distance_nm) AS nearest_nm,
        observed_at - lag(observed_at) OVER (PARTITION BY acft_id, other_id ORDER BY observed_at)
            AS pause
    FROM matching_observations SEMI JOIN tankers USING (acft_id)
    GROUP BY acft_id, other_id, observed_at, lat, lon, alt_baro
), met AS (
    SELECT *,
        max(observed_at) FILTER (pause IS NULL OR pause > INTERVAL 5 MINUTE)
            OVER (PARTITION BY acft_id, other_id ORDER BY observed_at) AS started_at
    FROM accompanied
)
SELECT acft_id AS tanker_id, other_id AS receiver_id, started_at, max(observed_at) AS ended_at,
    count(*) AS observations,
    arg_min(COLUMNS(['lat', 'lon', 'alt_baro']), observed_at),
    min(nearest_nm) AS min_distance_nm
FROM met
GROUP BY acft_id, other_id, started_at
HAVING ended_at - started_at >= INTERVAL 2 MINUTE
