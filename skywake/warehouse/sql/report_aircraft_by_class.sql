-- uses: load_aircraft_dimension
SELECT aircraft_type, count(*) AS aircraft_count FROM load_aircraft_dimension GROUP BY ALL
