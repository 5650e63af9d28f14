-- uses: validate_snapshots
SELECT DISTINCT acft_id,
    CASE
        WHEN squawk IN ('7500', '7600', '7700') THEN squawk
        WHEN emergency NOT IN ('', 'none') THEN emergency
    END AS distress,
    date_trunc('hour', epoch_ms(floor(observed_ms)::BIGINT)) AS hour_start,
    stored_aircraft.registration, aircraft_type
FROM validate_snapshots LEFT JOIN stored_aircraft ON acft_id = aircraft_id
WHERE distress IS NOT NULL
