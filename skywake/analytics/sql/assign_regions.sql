-- uses: transform_tracks
SELECT acft_id, region, count(*) AS observations,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM transform_tracks
GROUP BY ALL
