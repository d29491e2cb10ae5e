-- The changes that all waiting snapshots make to an empty ledger when taken by effective time.
-- uses: valid_records, first_seen_by_date AS accepted, field_differences
SELECT * FROM field_differences
