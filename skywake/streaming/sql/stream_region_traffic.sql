-- uses: timed_contacts
SELECT time_bucket(INTERVAL 15 MINUTE, observed_at) - to_minutes(earlier) AS window_start,
    {region} AS region,
    count(DISTINCT (acft_id, observed_at)) AS observations,
    count(DISTINCT acft_id) AS aircraft,
    max(alt_baro) AS max_altitude
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM timed_contacts)
GROUP BY ALL
