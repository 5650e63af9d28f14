-- Each aircraft as it was first observed.
-- uses: transform_tracks
SELECT acft_id AS aircraft_id, registration, type_code, aircraft_type
FROM transform_tracks
QUALIFY row_number() OVER (PARTITION BY acft_id ORDER BY observed_at) = 1
