-- The changes that the unprocessed voter files make to the stored ledger.
-- uses: unprocessed_voter_files AS chosen, unseen_above_marks AS accepted, field_differences
SELECT * FROM field_differences
