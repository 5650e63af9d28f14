-- uses: transform_tracks
SELECT aircraft_type,
    CASE WHEN time_delta_s < 30 THEN 'short' WHEN time_delta_s > 120 THEN 'long' ELSE 'normal' END
        AS gap_band,
    count(*) AS pairs,
    avg(abs(computed_climb_rate_fpm - climb_rate)) AS mean_abs_error,
    sqrt(avg((computed_climb_rate_fpm - climb_rate) ** 2)) AS rms_error,
    count(*) FILTER (sign(computed_climb_rate_fpm) = sign(climb_rate)) AS same_sign
FROM transform_tracks
WHERE NOT on_ground AND computed_climb_rate_fpm IS NOT NULL AND climb_rate IS NOT NULL
GROUP BY ALL
