-- uses: timed_contacts
WITH coverage AS (
    SELECT acft_id, date_trunc('minute', observed_at) AS minute_at,
        coalesce(nullif(regexp_extract(source_file, '_(f[0-9]{4})', 1), ''), 'unknown') AS feed,
        count(*) OVER (PARTITION BY acft_id, minute_at) AS feeds
    FROM timed_contacts
    GROUP BY acft_id, minute_at, feed
)
SELECT feed, count(DISTINCT acft_id) AS aircraft, count(*) AS covered_minutes,
    count(*) FILTER (feeds = 1) AS sole_minutes, sole_minutes / covered_minutes AS sole_share
FROM coverage
GROUP BY feed
