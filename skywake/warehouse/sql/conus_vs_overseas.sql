-- uses: activity_with_aircraft
SELECT observed_at::DATE AS activity_date, aircraft_type,
    count(*) FILTER (region = 'CONUS') AS conus_facts,
    count(*) FILTER (region <> 'CONUS') AS overseas_facts,
    count(DISTINCT aircraft_id) FILTER (region = 'CONUS') AS conus_aircraft,
    count(DISTINCT aircraft_id) FILTER (region <> 'CONUS') AS overseas_aircraft,
    conus_aircraft + overseas_aircraft - count(DISTINCT aircraft_id) AS both_aircraft,
    overseas_facts / count(*) AS overseas_share
FROM activity_with_aircraft
GROUP BY activity_date, aircraft_type
