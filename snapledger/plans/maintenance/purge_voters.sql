-- The rows that are left when the removed voters go with their changes and linked votes.
WITH purged AS (SELECT ncid FROM voters WHERE (data ->> 'status_cd') = 'R')
SELECT 'voters' AS table_name, voter_id AS row_id, ncid FROM voters ANTI JOIN purged USING (ncid)
UNION ALL
SELECT 'voter_changes', change_id, ncid FROM voter_changes ANTI JOIN purged USING (ncid)
UNION ALL
SELECT 'voter_history', history_id, h.ncid FROM voter_history h ANTI JOIN purged p ON p.ncid = h.voter_ncid
