-- uses: snapshot_file_audit
WITH polls AS (
    SELECT DISTINCT
        coalesce(nullif(regexp_extract(file_name, '_(f[0-9]{4})', 1), ''), 'unknown') AS feed,
        epoch_ms(trunc(snapshot_ms)::BIGINT) AS polled_at
    FROM snapshot_file_audit
    WHERE trunc(snapshot_ms) <= epoch_ms(TIMESTAMP '2024-02-01')
)
SELECT feed, lag(polled_at) OVER (PARTITION BY feed ORDER BY polled_at) AS gap_start,
    polled_at AS gap_end, date_diff('ms', gap_start, gap_end) AS gap_ms
FROM polls
QUALIFY gap_ms > 150000
