-- uses: flight_points
WITH legs AS (
    SELECT *, lag(lat, 1, lat) OVER flight AS other_lat, lag(lon, 1, lon) OVER flight AS other_lon
    FROM flight_points
    WINDOW flight AS (PARTITION BY acft_id, started_at ORDER BY observed_at)
)
SELECT acft_id, started_at, max(observed_at) AS ended_at, count(*) AS observations,
    max(alt_baro) AS max_altitude,
    avg(speed_mph) AS avg_speed_mph,
    sum({distance_to_other}) AS distance_nm,
    arg_min(nullif(callsign, ''), observed_at) AS callsign
FROM legs
GROUP BY ALL
