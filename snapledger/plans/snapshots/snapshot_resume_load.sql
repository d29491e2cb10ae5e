-- The changes that the lines above the marks of all voter files make to the stored ledger.
-- uses: voter_files AS chosen, unseen_above_marks AS accepted, change_summaries
SELECT * FROM change_summaries
