-- uses: transform_tracks
WITH daily AS (
    SELECT region, aircraft_type, observed_at::DATE AS activity_date,
        count(DISTINCT acft_id) AS seen_aircraft
    FROM transform_tracks
    WHERE NOT on_ground
    GROUP BY ALL
), calendar AS (
    SELECT DISTINCT region, aircraft_type,
        unnest((
            SELECT generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY)
            FROM daily
        ))::DATE AS activity_date
    FROM daily
)
SELECT region, aircraft_type, activity_date, coalesce(seen_aircraft, 0) AS aircraft,
    CASE WHEN count(*) OVER week_before = 7 THEN avg(aircraft) OVER week_before END AS baseline,
    coalesce(aircraft >= 2 * baseline AND aircraft >= baseline + 3, false) AS is_surge
FROM calendar LEFT JOIN daily USING (region, aircraft_type, activity_date)
WINDOW week_before AS (
    PARTITION BY region, aircraft_type ORDER BY activity_date
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
