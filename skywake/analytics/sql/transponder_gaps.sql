-- uses: transform_tracks
WITH legs AS (
    SELECT *, lead(observed_at) OVER track AS found_at, lead(alt_baro) OVER track AS other_alt,
        lead(lat) OVER track AS other_lat, lead(lon) OVER track AS other_lon,
        lead(on_ground) OVER track AS other_on_ground, max(observed_at) OVER () AS latest
    FROM transform_tracks
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
)
SELECT acft_id, observed_at AS lost_at, found_at,
    date_diff('ms', observed_at, coalesce(found_at, latest)) // 1000 AS silent_s,
    CASE other_on_ground WHEN true THEN 'on_ground' WHEN false THEN 'airborne' ELSE 'unheard' END
        AS ending,
    alt_baro AS lost_altitude, other_alt AS found_altitude, lat, lon, region,
    if(found_at IS NULL, NULL, {distance_to_other}) AS distance_nm
FROM legs
WHERE NOT on_ground AND coalesce(found_at, latest) - observed_at > INTERVAL 15 MINUTE
