-- uses: dedupe_observations
WITH gaps AS (
    SELECT *, date_diff('ms', lag(observed_at) OVER track, observed_at) // 1000 AS time_delta_s
    FROM dedupe_observations
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
)
SELECT * EXCLUDE (snapshot_ms, source_file, contact_idx, run_id, copies),
    (alt_baro - lag(alt_baro) OVER track) / (nullif(time_delta_s, 0) / 60)
        AS computed_climb_rate_fpm,
    (gs - lag(gs) OVER track) / nullif(time_delta_s, 0) AS acceleration_kts_per_s,
    ((heading - lag(heading) OVER track + 180) % 360 + 360) % 360 - 180 AS heading_change_deg,
    gs * 1.15078 AS speed_mph,
    {aircraft_class} AS aircraft_type,
    {region} AS region
FROM gaps
WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
