-- uses: flight_points
WITH owned AS (
    SELECT *,
        translate(
            regexp_replace(trim(owner_name, ' '), ' +', ' ', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS normalised
    FROM flight_points
), flights AS (
    SELECT acft_id, started_at,
        coalesce(arg_min(nullif(normalised, ''), observed_at), 'unknown') AS owner_name,
        date_diff('ms', started_at, max(observed_at)) AS duration_ms
    FROM owned
    GROUP BY acft_id, started_at
)
SELECT owner_name, started_at::DATE AS activity_date, count(*) AS flights,
    count(DISTINCT acft_id) AS aircraft, sum(duration_ms)::BIGINT AS airborne_ms,
    max(duration_ms) AS longest_ms
FROM flights
GROUP BY ALL
