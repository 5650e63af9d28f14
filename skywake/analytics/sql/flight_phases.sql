-- uses: transform_tracks
WITH phased AS (
    SELECT *,
        observed_at - lag(observed_at) OVER track > INTERVAL 15 MINUTE AS after_gap,
        CASE
            WHEN on_ground THEN 'ground'
            WHEN computed_climb_rate_fpm IS NULL OR after_gap THEN 'unknown'
            WHEN computed_climb_rate_fpm > 256 THEN 'climb'
            WHEN computed_climb_rate_fpm < -256 THEN 'descent'
            ELSE 'level'
        END AS phase
    FROM transform_tracks
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
), marked AS (
    SELECT *, lag(phase) OVER (PARTITION BY acft_id ORDER BY observed_at) AS previous FROM phased
), stretches AS (
    SELECT *,
        max(observed_at) FILTER (after_gap OR phase IS DISTINCT FROM previous)
            OVER (PARTITION BY acft_id ORDER BY observed_at) AS started_at
    FROM marked
)
SELECT acft_id, started_at, max(observed_at) AS ended_at, phase, count(*) AS observations,
    arg_min_null(alt_baro, observed_at) AS start_altitude,
    arg_max_null(alt_baro, observed_at) AS end_altitude
FROM stretches
GROUP BY ALL
