-- uses: timed_contacts
SELECT acft_id, observed_at, lat, lon, alt_baro, gs, on_ground, position_source, callsign,
    registration, type_code, type_desc, owner_name, category, geom_alt, heading, climb_rate, seen,
    seen_pos, squawk, emergency, snapshot_ms, source_file, contact_idx, run_id,
    count(*) OVER (PARTITION BY acft_id, observed_at) AS copies
FROM timed_contacts
QUALIFY row_number() OVER (
    PARTITION BY acft_id, observed_at ORDER BY snapshot_ms, source_file, contact_idx, run_id
) = 1
