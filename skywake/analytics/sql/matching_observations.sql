-- The close pairs of observations of different aircraft, each from both sides.
-- uses: dedupe_observations
WITH precise AS (
    SELECT acft_id, observed_at, lat, lon, alt_baro, epoch_ms(observed_at) // 10000 AS tick
    FROM dedupe_observations
    WHERE NOT on_ground AND position_source = 'exact'
)
SELECT *, {distance_to_other} AS distance_nm
FROM (SELECT * REPLACE (tick + unnest([-1, 0, 1]) AS tick) FROM precise)
JOIN precise AS other(other_id, other_at, other_lat, other_lon, other_alt) USING (tick)
WHERE acft_id <> other_id
    AND abs(date_diff('ms', observed_at, other_at)) <= 10000
    AND abs(alt_baro - other_alt) <= 1000
    AND distance_nm <= 2
