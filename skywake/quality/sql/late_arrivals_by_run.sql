-- uses: timed_contacts
WITH arrivals AS (
    SELECT acft_id, observed_at, min(run_id) AS run_id FROM timed_contacts GROUP BY ALL
), latest AS (
    SELECT acft_id, run_id, max(observed_at) AS latest_at FROM timed_contacts GROUP BY ALL
), judged AS (
    SELECT arrivals.*, max(date_diff('ms', observed_at, latest_at)) AS lateness
    FROM arrivals LEFT JOIN latest
        ON latest.acft_id = arrivals.acft_id
        AND latest.run_id < arrivals.run_id
        AND latest_at > observed_at
    GROUP BY ALL
)
SELECT run_id, contacts, count(acft_id) AS new_keys, count(lateness) AS late_keys,
    max(lateness) AS max_lateness_ms
FROM (SELECT run_id, count(*) AS contacts FROM timed_contacts GROUP BY ALL)
LEFT JOIN judged USING (run_id)
GROUP BY ALL
