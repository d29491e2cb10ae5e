-- The facts that the unprocessed history files add, in short.
-- uses: history_load
SELECT ncid, election_desc, file_id, line_no, election_lbl, voting_method, voter_ncid FROM history_load
