SELECT aircraft_id, observed_at AT TIME ZONE 'UTC' AS observed_at, lat, lon, altitude, speed,
    climb_rate, region, registration, type_code, aircraft_type
FROM stored_activity JOIN stored_aircraft USING (aircraft_id)
