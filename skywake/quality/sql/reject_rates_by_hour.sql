-- uses: raw_contacts, rejected_contacts
WITH hourly AS (
    SELECT source_file, contact_idx,
        date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hour_start,
        count(*) OVER (PARTITION BY hour_start) AS contacts
    FROM raw_contacts
), failures AS (
    SELECT hour_start, contacts, unnest(string_split(reasons, ',')) AS reason
    FROM hourly JOIN rejected_contacts USING (source_file, contact_idx)
)
SELECT hour_start, reason, count(*) AS rejected, contacts, count(*) / contacts AS share
FROM failures
GROUP BY hour_start, reason, contacts
