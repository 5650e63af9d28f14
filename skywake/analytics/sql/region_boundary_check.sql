-- uses: transform_tracks, zone_hits
WITH zoned AS (
    SELECT acft_id, observed_at, arg_min(filed_region, zone_id) AS filed
    FROM zone_hits JOIN boundary_zones USING (zone_id)
    GROUP BY ALL
)
SELECT region AS box_region, coalesce(filed, 'unzoned') AS zone_region, count(*) AS observations,
    count(DISTINCT acft_id) AS aircraft, box_region = zone_region AS agrees
FROM transform_tracks LEFT JOIN zoned USING (acft_id, observed_at)
GROUP BY box_region, zone_region
