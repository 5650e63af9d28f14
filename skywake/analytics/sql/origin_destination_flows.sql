-- uses: flight_points
WITH flights AS (
    SELECT acft_id,
        floor(arg_min(lat, observed_at))::INT AS origin_lat,
        floor(arg_min(lon, observed_at))::INT AS origin_lon,
        floor(arg_max(lat, observed_at))::INT AS dest_lat,
        floor(arg_max(lon, observed_at))::INT AS dest_lon,
        date_diff('ms', started_at, max(observed_at)) / 60000 AS duration_min
    FROM flight_points
    GROUP BY acft_id, started_at
    HAVING count(*) > 1
)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, count(*) AS flights,
    count(DISTINCT acft_id) AS aircraft, avg(duration_min) AS avg_minutes
FROM flights
GROUP BY ALL
