-- The stored voters that no record of the largest statewide snapshot names.
-- uses: statewide_sizes, snapshot_parse_lines
WITH full_snapshot AS (SELECT file_id FROM statewide_sizes ORDER BY line_count DESC, file_id DESC LIMIT 1)
SELECT voter_id, ncid, data ->> 'status_cd' AS status_cd,
       (SELECT max(snapshot_dt) FROM voter_changes c WHERE c.ncid = v.ncid) AS last_changed
FROM voters v
WHERE EXISTS (FROM full_snapshot)
  AND ncid NOT IN (SELECT value FROM snapshot_parse_lines JOIN full_snapshot USING (file_id) WHERE field = 'ncid')
