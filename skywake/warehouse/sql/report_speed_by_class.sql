-- uses: load_warehouse, load_aircraft_dimension
SELECT aircraft_type, min(speed) AS min_speed, max(speed) AS max_speed, avg(speed) AS avg_speed
FROM load_warehouse JOIN load_aircraft_dimension USING (aircraft_id)
GROUP BY ALL
