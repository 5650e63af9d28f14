-- uses: transform_tracks
SELECT observed_at::DATE AS activity_date, region, position_source,
    count(*) AS observations,
    count(*) / sum(count(*)) OVER (PARTITION BY activity_date, region) AS share,
    count(*) - count(alt_baro) AS no_altitude,
    count(*) - count(gs) AS no_speed,
    count(*) - count(heading) AS no_heading,
    avg(seen) AS avg_seen
FROM transform_tracks
GROUP BY activity_date, region, position_source
