-- uses: dedupe_observations, zone_hits
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY acft_id ORDER BY observed_at) AS point_no
    FROM dedupe_observations
), inside AS (
    SELECT *, lag(point_no) OVER (PARTITION BY acft_id, zone_id ORDER BY point_no) AS last_inside
    FROM numbered JOIN zone_hits USING (acft_id, observed_at) JOIN boundary_zones USING (zone_id)
    WHERE (floor_ft IS NULL OR alt_baro >= floor_ft)
        AND (ceiling_ft IS NULL OR alt_baro <= ceiling_ft)
)
SELECT zone_id, observed_at::DATE AS activity_date, count(*) AS observations,
    count(DISTINCT acft_id) AS aircraft,
    count(*) FILTER (last_inside IS DISTINCT FROM point_no - 1) AS entries
FROM inside
GROUP BY ALL
