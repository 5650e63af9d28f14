-- uses: ground_sites
SELECT site[1] AS cell_lat, site[2] AS cell_lon, count(DISTINCT cell) AS cells,
    count(*) AS observations, count(DISTINCT acft_id) AS aircraft, avg(lat) AS lat, avg(lon) AS lon
FROM ground_sites
GROUP BY site
HAVING observations >= 5
