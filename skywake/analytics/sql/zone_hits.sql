-- Each observation with every zone whose outline holds it, by the even-odd rule.
-- uses: dedupe_observations
WITH edges AS (
    SELECT zone_id, unnest(vertices) AS a, unnest(vertices[2:] || [vertices[1]]) AS b
    FROM boundary_zones
), level_edges AS (
    SELECT acft_id, observed_at, zone_id, lat, lon, a, b,
        (b.lon - a.lon) * (lat - a.lat) - (b.lat - a.lat) * (lon - a.lon) AS side
    FROM dedupe_observations
    JOIN edges ON lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
)
SELECT acft_id, observed_at, zone_id
FROM level_edges
GROUP BY ALL
HAVING bool_or(side = 0 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))
    OR count(*) FILTER (lat < greatest(a.lat, b.lat) AND side * (b.lat - a.lat) > 0) % 2 = 1
