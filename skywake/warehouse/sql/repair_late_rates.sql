-- uses: incremental_run_loads, clean_facts
SELECT aircraft_id, observed_at,
    loaded.climb_rate AS old_climb_rate,
    loaded.acceleration AS old_acceleration,
    loaded.heading_change AS old_heading_change,
    correct.climb_rate, correct.acceleration, correct.heading_change
FROM incremental_run_loads AS loaded JOIN clean_facts AS correct USING (aircraft_id, observed_at)
WHERE list_bool_or(list_transform(
    [
        [loaded.climb_rate, correct.climb_rate],
        [loaded.acceleration, correct.acceleration],
        [loaded.heading_change, correct.heading_change]
    ],
    lambda pair: list_count(pair) = 1 OR abs(pair[1] - pair[2]) > 0.000001
))
