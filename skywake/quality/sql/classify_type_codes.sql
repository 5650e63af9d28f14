SELECT type_code, {aircraft_class} AS aircraft_type,
    count(*) AS contacts, count(DISTINCT acft_id) AS aircraft
FROM validated_contacts
WHERE type_code IS NOT NULL
GROUP BY ALL
