-- uses: transform_tracks
SELECT acft_id AS aircraft_id, observed_at,
    computed_climb_rate_fpm AS climb_rate,
    acceleration_kts_per_s AS acceleration,
    heading_change_deg AS heading_change,
    alt_baro - lag(alt_baro) OVER track AS altitude_change,
    stddev_samp(speed_mph) OVER (track ROWS 4 PRECEDING) AS speed_variability,
    aircraft_type, region
FROM transform_tracks
WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
