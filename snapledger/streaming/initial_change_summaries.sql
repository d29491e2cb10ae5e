-- The changes that all waiting snapshots make to an empty ledger, one row each.
-- uses: valid_records, first_seen_by_arrival AS accepted, change_summaries
SELECT * FROM change_summaries
