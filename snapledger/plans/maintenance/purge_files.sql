-- The voters who lose changes when the cancelled files go.
-- uses: numbered_changes
SELECT ncid, count(*) FILTER (file_status = 3) AS changes_removed, count(*) FILTER (file_status <> 3) AS changes_kept,
       arg_max(change_id, version_no) FILTER (file_status <> 3) AS last_change_id,
       coalesce(bool_and(file_status = 3) FILTER (op_code = 'A'), false) AS add_lost
FROM numbered_changes JOIN source_files USING (file_id)
GROUP BY ncid
HAVING changes_removed > 0
