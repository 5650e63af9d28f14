-- uses: dedupe_observations
SELECT cells_per_degree,
    floor(lat * cells_per_degree)::INT AS cell_lat,
    floor(lon * cells_per_degree)::INT AS cell_lon,
    count(*) AS observations, count(DISTINCT acft_id) AS aircraft, avg(alt_baro) AS avg_altitude
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM dedupe_observations WHERE NOT on_ground)
GROUP BY ALL
