-- uses: first_seen_aircraft
SELECT *, false AS is_new FROM stored_aircraft
UNION ALL BY NAME
SELECT *, true AS is_new FROM first_seen_aircraft ANTI JOIN stored_aircraft USING (aircraft_id)
