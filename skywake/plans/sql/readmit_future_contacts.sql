-- uses: flatten_contacts, rejected_contacts
SELECT contact.*
FROM flatten_contacts AS contact JOIN rejected_contacts USING (source_file, contact_idx)
WHERE reasons = 'future_time' AND observed_ms <= epoch_ms(TIMESTAMP '2024-02-08')
