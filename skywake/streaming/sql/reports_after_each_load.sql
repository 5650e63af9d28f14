-- uses: stream_warehouse_load, validate_snapshots
WITH deliveries AS (
    SELECT DISTINCT landed_at::DATE AS delivery FROM raw_snapshots
), aircraft AS (
    SELECT acft_id AS aircraft_id, landed_at::DATE AS added_on, {aircraft_class} AS aircraft_type
    FROM validate_snapshots JOIN raw_snapshots ON source_file = file_name
    QUALIFY row_number() OVER (
        PARTITION BY acft_id
        ORDER BY landed_at::DATE, floor(observed_ms), snapshot_ms, source_file, contact_idx
    ) = 1
), facts AS (
    SELECT delivery, region, aircraft_type, altitude, speed
    FROM stream_warehouse_load JOIN aircraft USING (aircraft_id)
    JOIN deliveries ON loaded_on <= delivery
)
SELECT delivery AS loaded_on, 'aircraft_count' AS measure, aircraft_type AS group_name,
    count(*)::DOUBLE AS value
FROM aircraft JOIN deliveries ON added_on <= delivery GROUP BY 1, 3
UNION ALL SELECT delivery, 'avg_altitude', region, avg(altitude) FROM facts GROUP BY 1, 3
UNION ALL SELECT delivery, 'min_speed', aircraft_type, min(speed) FROM facts GROUP BY 1, 3
UNION ALL SELECT delivery, 'max_speed', aircraft_type, max(speed) FROM facts GROUP BY 1, 3
UNION ALL SELECT delivery, 'avg_speed', aircraft_type, avg(speed) FROM facts GROUP BY 1, 3
