-- uses: dedupe_observations
SELECT acft_id, observed_at, min(observed_at) OVER (PARTITION BY acft_id) AS first_at,
    lat, lon, alt_baro, gs, heading, on_ground, callsign, {region} AS region
FROM dedupe_observations
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY acft_id)
