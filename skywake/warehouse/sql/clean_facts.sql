-- The clean rows as facts.
-- uses: transform_tracks
SELECT acft_id AS aircraft_id, region, observed_at, lat, lon,
    alt_baro::DOUBLE AS altitude,
    speed_mph AS speed,
    computed_climb_rate_fpm AS climb_rate,
    acceleration_kts_per_s AS acceleration,
    heading_change_deg AS heading_change,
    on_ground
FROM transform_tracks
