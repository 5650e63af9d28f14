-- uses: activity_with_aircraft
SELECT region, aircraft_type, count(*) AS facts, avg(altitude) AS avg_altitude,
    min(speed) AS min_speed, max(speed) AS max_speed, avg(speed) AS avg_speed
FROM activity_with_aircraft
GROUP BY ALL
