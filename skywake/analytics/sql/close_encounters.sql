-- uses: matching_observations
SELECT least(observed_at, other_at)::DATE AS activity_date, acft_id AS acft_a, other_id AS acft_b,
    count(*) AS matches,
    min(least(observed_at, other_at)) AS first_at,
    max(greatest(observed_at, other_at)) AS last_at,
    min(distance_nm) AS min_distance_nm
FROM matching_observations
WHERE acft_id < other_id
GROUP BY ALL
