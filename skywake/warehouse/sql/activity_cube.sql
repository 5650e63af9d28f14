-- uses: activity_with_aircraft
WITH dated AS (SELECT *, strftime(observed_at, '%Y-%m-%d') AS utc_day FROM activity_with_aircraft)
SELECT grouping(utc_day, dated.region, dated.aircraft_type)::INT AS rolled_up,
    coalesce(utc_day, 'ALL') AS activity_day,
    coalesce(dated.region, 'ALL') AS region,
    coalesce(dated.aircraft_type, 'ALL') AS aircraft_type,
    count(*) AS facts,
    count(DISTINCT aircraft_id) AS aircraft,
    avg(altitude) AS avg_altitude,
    max(speed) AS max_speed
FROM dated
GROUP BY CUBE (utc_day, dated.region, dated.aircraft_type)
HAVING facts > 0
