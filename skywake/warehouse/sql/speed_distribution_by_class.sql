SELECT aircraft_type, count(*) AS facts,
    quantile_cont(speed, 0.05) AS p05,
    quantile_cont(speed, 0.25) AS p25,
    quantile_cont(speed, 0.5) AS p50,
    quantile_cont(speed, 0.75) AS p75,
    quantile_cont(speed, 0.95) AS p95
FROM stored_activity JOIN stored_aircraft USING (aircraft_id)
WHERE NOT on_ground AND speed IS NOT NULL
GROUP BY ALL
