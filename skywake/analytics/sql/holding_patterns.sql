-- uses: flight_points
WITH turns AS (
    SELECT *,
        coalesce(((heading - lag(heading) OVER flight + 180) % 360 + 360) % 360 - 180, 0) AS turn
    FROM flight_points
    WINDOW flight AS (PARTITION BY acft_id, started_at ORDER BY observed_at)
), windings AS (
    SELECT *, round(abs(sum(turn) OVER recent), 3) AS winding
    FROM turns
    WINDOW recent AS (
        PARTITION BY acft_id, started_at ORDER BY observed_at RANGE INTERVAL 15 MINUTE PRECEDING
    )
)
SELECT acft_id, started_at, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(*) AS circling_observations, max(winding) AS max_winding_deg
FROM windings
WHERE winding >= 360
GROUP BY ALL
