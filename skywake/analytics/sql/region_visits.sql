-- uses: transform_tracks
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY acft_id ORDER BY observed_at)
            - row_number() OVER (PARTITION BY acft_id, region ORDER BY observed_at) AS stay
    FROM transform_tracks
)
SELECT acft_id, min(observed_at) AS first_at, max(observed_at) AS last_at, region,
    count(*) AS observations,
    lag(region) OVER stays AS came_from,
    lead(region) OVER stays AS went_to
FROM numbered
GROUP BY acft_id, region, stay
WINDOW stays AS (PARTITION BY acft_id ORDER BY min(observed_at))
