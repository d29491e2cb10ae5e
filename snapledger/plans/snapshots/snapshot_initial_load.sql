-- The changes that all waiting snapshots make to an empty ledger.
-- uses: valid_records, first_seen_by_arrival AS accepted, field_differences
SELECT * FROM field_differences
