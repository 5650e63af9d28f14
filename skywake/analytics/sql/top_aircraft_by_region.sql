-- uses: transform_tracks
WITH legs AS (
    SELECT *, date_diff('ms', lag(observed_at) OVER track, observed_at) AS leg_ms
    FROM transform_tracks
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
    QUALIFY NOT on_ground AND NOT lag(on_ground) OVER track AND leg_ms <= 900000
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY sum(leg_ms) DESC, acft_id))::INT AS place,
    acft_id, sum(leg_ms)::BIGINT AS airborne_ms
FROM legs
GROUP BY region, acft_id
QUALIFY place <= 10
