-- Each warning and each error of a waiting line.
-- uses: checked_records
SELECT file_id, line_no, surplus IN (1, 3) AS is_warning,
       CASE WHEN is_warning THEN 'extra_' || surplus WHEN surplus > 0 THEN 'too_many' ELSE 'too_few' END AS message,
       line
FROM line_shapes
WHERE surplus <> 0
UNION ALL
SELECT file_id, line_no, false, if(ncid IS NULL, 'no_ncid', 'bad_value'), line
FROM checked_records JOIN snapshot_lines USING (file_id, line_no)
WHERE ncid IS NULL OR NOT well_typed
