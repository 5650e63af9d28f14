-- uses: close_encounters
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([acft_a, acft_b]) AS acft_id, unnest([acft_b, acft_a]) AS partner
    FROM close_encounters
    WHERE matches >= 5
), reach AS (
    SELECT acft_id, acft_id AS reached FROM links
    UNION
    SELECT reach.acft_id, partner FROM reach JOIN links ON links.acft_id = reached
)
SELECT acft_id, min(reached) AS group_id, count(*) AS group_size, partners
FROM reach JOIN (SELECT acft_id, count(*) AS partners FROM links GROUP BY ALL) USING (acft_id)
GROUP BY ALL
