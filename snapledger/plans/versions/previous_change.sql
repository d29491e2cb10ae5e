-- Each change with the same voter's change before it.
SELECT change_id, ncid,
       lag(change_id) OVER log AS prev_change_id,
       lag(snapshot_dt) OVER log AS prev_snapshot_dt,
       lead(change_id) OVER log IS NULL AS is_latest
FROM voter_changes
WINDOW log AS (PARTITION BY ncid ORDER BY snapshot_dt, op_code, file_id, file_lineno, change_id)
