-- uses: dedupe_observations, ground_sites
WITH movements AS (
    SELECT acft_id, on_ground AS is_landing, observed_at::DATE AS activity_date,
        if(on_ground, observed_at, lag(observed_at) OVER track) AS grounded_at
    FROM dedupe_observations
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
    QUALIFY on_ground <> lag(on_ground) OVER track
        AND observed_at - lag(observed_at) OVER track <= INTERVAL 15 MINUTE
), established AS (
    SELECT acft_id, observed_at AS grounded_at, site
    FROM ground_sites
    QUALIFY count(*) OVER (PARTITION BY site) >= 5
)
SELECT site[1] AS cell_lat, site[2] AS cell_lon, activity_date,
    count(*) FILTER (NOT is_landing) AS takeoffs,
    count(*) FILTER (is_landing) AS landings,
    count(DISTINCT acft_id) AS aircraft
FROM movements JOIN established USING (acft_id, grounded_at)
GROUP BY site, activity_date
