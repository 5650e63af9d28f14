-- uses: dedupe_observations
SELECT row_number() OVER (ORDER BY acft_id, observed_at) AS row_no, acft_id, observed_at,
    row_number() OVER (PARTITION BY acft_id ORDER BY observed_at) AS point_no, lat, lon, alt_baro
FROM dedupe_observations
