-- uses: origin_destination_flows
WITH RECURSIVE links AS (
    SELECT [origin_lat, origin_lon] AS origin, [dest_lat, dest_lon] AS dest, flights
    FROM origin_destination_flows
    WHERE origin <> dest
), cells AS (
    SELECT cell, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals,
        count(*) OVER () AS n
    FROM (
        SELECT origin AS cell, flights AS departures, 0 AS arrivals FROM links
        UNION ALL
        SELECT dest, 0, flights FROM links
    )
    GROUP BY cell
), ranks AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM cells
    UNION ALL
    SELECT cell, departures, arrivals, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(departures = 0, score, 0)) OVER () / n),
        iteration + 1
    FROM ranks LEFT JOIN (
        SELECT dest AS cell, sum(score * flights / departures) AS received
        FROM ranks JOIN links ON ranks.cell = origin
        GROUP BY dest
    ) USING (cell)
    WHERE iteration < 20
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, departures, arrivals, score
FROM ranks
WHERE iteration = 20
