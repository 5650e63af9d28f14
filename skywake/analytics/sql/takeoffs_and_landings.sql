-- uses: transform_tracks
WITH changes AS (
    SELECT * FROM transform_tracks
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
    QUALIFY on_ground <> lag(on_ground) OVER track
        AND observed_at - lag(observed_at) OVER track <= INTERVAL 15 MINUTE
)
SELECT acft_id, observed_at, if(on_ground, 'landing', 'takeoff') AS movement, lat, lon, region,
    CASE WHEN lag(on_ground) OVER moves AND NOT on_ground
        THEN date_diff('ms', lag(observed_at) OVER moves, observed_at) // 1000
    END AS turnaround_s
FROM changes
WINDOW moves AS (PARTITION BY acft_id ORDER BY observed_at)
