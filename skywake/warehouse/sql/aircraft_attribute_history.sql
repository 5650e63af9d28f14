-- uses: dedupe_observations
WITH known AS (
    SELECT acft_id, observed_at,
        last_value(registration IGNORE NULLS) OVER track AS registration,
        last_value(type_code IGNORE NULLS) OVER track AS type_code
    FROM dedupe_observations
    WINDOW track AS (PARTITION BY acft_id ORDER BY observed_at)
), starts AS (
    SELECT * FROM known
    QUALIFY [registration, type_code] IS DISTINCT FROM
        lag([registration, type_code]) OVER (PARTITION BY acft_id ORDER BY observed_at)
)
SELECT acft_id, row_number() OVER versions AS version_no, registration, type_code,
    observed_at AS valid_from, lead(observed_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY acft_id ORDER BY observed_at)
