-- uses: ml_feature_table
SELECT observed_at::DATE AS activity_date, aircraft_type, feature,
    count(x) AS present, count(*) - count(x) AS missing, min(x) AS min_value, max(x) AS max_value,
    avg(abs(x)) AS mean_abs, sqrt(avg(x * x)) AS rms
FROM ml_feature_table
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (climb_rate, acceleration, heading_change, altitude_change, speed_variability)
)
GROUP BY ALL
