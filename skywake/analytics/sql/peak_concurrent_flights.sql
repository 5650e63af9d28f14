-- The count can only rise at midnight or where a flight starts.
-- uses: flight_sessions
WITH days AS (
    SELECT started_at,
        unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM flight_sessions
), rises AS (
    SELECT greatest(started_at, midnight) AS instant, count(*) AS flights FROM days GROUP BY ALL
), levels AS (
    SELECT instant, flights, count(*) AS under_way
    FROM rises JOIN flight_sessions ON instant BETWEEN started_at AND ended_at
    GROUP BY ALL
)
SELECT instant::DATE AS activity_date, sum(flights)::BIGINT AS flights,
    max(under_way) AS peak_flights, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
