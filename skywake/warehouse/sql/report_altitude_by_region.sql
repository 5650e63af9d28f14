-- uses: load_warehouse
SELECT region, avg(altitude) AS avg_altitude FROM load_warehouse GROUP BY ALL
