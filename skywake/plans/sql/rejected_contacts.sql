-- uses: raw_contacts, flatten_contacts
SELECT source_file, contact_idx, acft_id,
    concat_ws(',',
        CASE WHEN acft_id IS NULL THEN 'null_id' END,
        CASE WHEN NOT regexp_full_match(acft_id, '[0-9a-f]{6}') THEN 'bad_id' END,
        CASE WHEN position_source IS NULL THEN 'no_position' END,
        CASE WHEN position_source NOTNULL AND (lat IS NULL OR abs(lat) > 90) THEN 'bad_lat' END,
        CASE WHEN position_source NOTNULL AND (lon IS NULL OR abs(lon) > 180) THEN 'bad_lon' END,
        CASE WHEN (raw ->> 'alt_baro') NOTNULL AND alt_baro IS NULL THEN 'bad_altitude' END,
        CASE WHEN (raw ->> 'gs') NOTNULL AND (gs IS NULL OR gs < 0) THEN 'bad_speed' END,
        CASE WHEN observed_ms IS NULL OR observed_ms <= 0 THEN 'bad_time' END,
        CASE WHEN observed_ms > epoch_ms(TIMESTAMP '2024-02-01') THEN 'future_time' END
    ) AS reasons
FROM flatten_contacts JOIN raw_contacts USING (source_file, contact_idx)
WHERE reasons <> ''
