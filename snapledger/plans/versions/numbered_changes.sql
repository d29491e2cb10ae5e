-- The change log with each voter's changes numbered in log order, and their data as maps of text.
SELECT * EXCLUDE (data),
       from_json(data, '"MAP(VARCHAR, VARCHAR)"') AS record,
       row_number() OVER (
           PARTITION BY ncid ORDER BY snapshot_dt, op_code, file_id, file_lineno, change_id
       ) AS version_no
FROM voter_changes
