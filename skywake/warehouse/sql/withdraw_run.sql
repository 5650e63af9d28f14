WITH former AS ({clean_facts}
), kept_contacts AS (
    SELECT * FROM validated_contacts WHERE run_id <> '20240123T001021Z'
), remaining AS (
    WITH validated_contacts AS (SELECT * FROM kept_contacts) SELECT * FROM ({clean_facts})
)
SELECT *, 'deleted' AS outcome FROM former ANTI JOIN remaining USING (aircraft_id, observed_at)
UNION ALL
SELECT b.*, 'updated'
FROM former AS a JOIN remaining AS b USING (aircraft_id, observed_at)
WHERE a.region <> b.region OR a.on_ground <> b.on_ground OR list_bool_or(list_transform(
    [
        [a.lat, b.lat], [a.lon, b.lon], [a.altitude, b.altitude], [a.speed, b.speed],
        [a.climb_rate, b.climb_rate], [a.acceleration, b.acceleration],
        [a.heading_change, b.heading_change]
    ],
    lambda pair: list_count(pair) = 1 OR abs(pair[1] - pair[2]) > 0.000001
))
