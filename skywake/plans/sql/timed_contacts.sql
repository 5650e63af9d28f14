-- The validated contacts with their time in whole milliseconds.
SELECT *, epoch_ms(floor(observed_ms)::BIGINT) AS observed_at FROM validated_contacts
