-- The first-write facts of a relation `delivered`: validated contacts with a `delivery`.
-- After each delivery, everything delivered so far is cleaned anew.
WITH known AS (
    SELECT contact.*, loaded.delivery AS loaded_by,
        epoch_ms(floor(observed_ms)::BIGINT) AS observed_at
    FROM delivered AS contact
    JOIN (SELECT DISTINCT delivery FROM delivered) AS loaded ON contact.delivery <= loaded.delivery
    QUALIFY row_number() OVER (
        PARTITION BY loaded_by, acft_id, observed_at
        ORDER BY snapshot_ms, source_file, contact_idx, contact.delivery
    ) = 1
), gaps AS (
    SELECT *, nullif(date_diff('ms', lag(observed_at) OVER track, observed_at) // 1000, 0) AS gap_s
    FROM known
    WINDOW track AS (PARTITION BY loaded_by, acft_id ORDER BY observed_at)
)
SELECT acft_id AS aircraft_id, {region} AS region, observed_at, lat, lon,
    alt_baro::DOUBLE AS altitude,
    gs * 1.15078 AS speed,
    (alt_baro - lag(alt_baro) OVER track) / (gap_s / 60) AS climb_rate,
    (gs - lag(gs) OVER track) / gap_s AS acceleration,
    ((heading - lag(heading) OVER track + 180) % 360 + 360) % 360 - 180 AS heading_change,
    on_ground, loaded_by
FROM gaps
WINDOW track AS (PARTITION BY loaded_by, acft_id ORDER BY observed_at)
QUALIFY loaded_by = min(loaded_by) OVER (PARTITION BY acft_id, observed_at)
