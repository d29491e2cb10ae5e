-- The stored record and ordered changes of every voter that the waiting history rows name.
-- uses: numbered_changes
SELECT ncid, coalesce(version_no, 0) AS seq, voter_id,
       data ->> 'last_name' AS last_name, data ->> 'status_cd' AS status_cd, change_id, op_code, snapshot_dt
FROM (SELECT DISTINCT ncid FROM history_rows WHERE ncid IS NOT NULL)
LEFT JOIN voters USING (ncid)
LEFT JOIN numbered_changes USING (ncid)
