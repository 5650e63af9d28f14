-- uses: raw_contacts
WITH located AS (
    SELECT *,
        CASE
            WHEN (raw ->> 'lat') IS NOT NULL AND (raw ->> 'lon') IS NOT NULL
                THEN ['exact', raw ->> 'lat', raw ->> 'lon']
            WHEN (raw ->> 'rr_lat') IS NOT NULL AND (raw ->> 'rr_lon') IS NOT NULL
                THEN ['rounded', raw ->> 'rr_lat', raw ->> 'rr_lon']
            WHEN (raw ->> 'lastPosition') IS NOT NULL
                THEN ['stale', raw ->> '$.lastPosition.lat', raw ->> '$.lastPosition.lon']
        END AS place,
        if(json_exists(raw, '$.baro_rate'), raw ->> 'baro_rate', raw ->> 'geom_rate') AS rate,
        coalesce((raw ->> 'alt_baro') = 'ground', false) AS on_ground
    FROM raw_contacts
), numbers AS (
    SELECT *,
        list_transform(
            [place[2], place[3], raw ->> 'gs', raw ->> 'track', raw ->> 'seen', raw ->> 'seen_pos',
                raw ->> 'alt_baro', raw ->> 'alt_geom', rate],
            lambda x: CASE
                WHEN regexp_full_match(x, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE)
            END
        ) AS n,
        list_transform(n, lambda x: if(x = floor(x), try_cast(x AS BIGINT), NULL)) AS whole
    FROM located
)
SELECT source_file, contact_idx, snapshot_ms,
    raw ->> 'hex' AS acft_id,
    snapshot_ms - 1000 * n[5] AS observed_ms,
    n[1] AS lat,
    n[2] AS lon,
    if(on_ground, 0, whole[7]) AS alt_baro,
    n[3] AS gs,
    on_ground,
    place[1] AS position_source,
    regexp_replace(raw ->> 'flight', '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS callsign,
    raw ->> 'r' AS registration,
    raw ->> 't' AS type_code,
    raw ->> 'desc' AS type_desc,
    raw ->> 'ownOp' AS owner_name,
    raw ->> 'category' AS category,
    whole[8] AS geom_alt,
    n[4] AS heading,
    whole[9] AS climb_rate,
    n[5] AS seen,
    n[6] AS seen_pos,
    raw ->> 'squawk' AS squawk,
    raw ->> 'emergency' AS emergency
FROM numbers
