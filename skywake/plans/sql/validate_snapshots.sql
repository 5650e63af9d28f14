-- uses: flatten_contacts, rejected_contacts
SELECT * FROM flatten_contacts ANTI JOIN rejected_contacts USING (source_file, contact_idx)
