-- uses: flight_points, flight_sessions
WITH minutes AS (
    SELECT acft_id,
        unnest(generate_series(
            date_trunc('minute', started_at + INTERVAL 59999 MILLISECOND),
            ended_at,
            INTERVAL 1 MINUTE
        )) AS minute_at
    FROM flight_sessions
), blended AS (
    SELECT minutes.*, a.observed_at < minute_at AS interpolated,
        date_diff('ms', a.observed_at, minute_at)
            / greatest(date_diff('ms', a.observed_at, b.observed_at), 1) AS progress,
        a.lat + progress * (b.lat - a.lat) AS north,
        a.lon + progress * (((b.lon - a.lon + 180) % 360 + 360) % 360 - 180) AS east,
        a.alt_baro + progress * (b.alt_baro - a.alt_baro) AS altitude
    FROM minutes
    ASOF JOIN flight_points AS a ON a.acft_id = minutes.acft_id AND minute_at >= a.observed_at
    ASOF JOIN flight_points AS b ON b.acft_id = minutes.acft_id AND minute_at <= b.observed_at
)
SELECT acft_id, minute_at, north AS lat,
    CASE WHEN east > 180 THEN east - 360 WHEN east < -180 THEN east + 360 ELSE east END AS lon,
    altitude, interpolated
FROM blended
