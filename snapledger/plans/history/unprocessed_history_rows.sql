-- The typed rows of the unprocessed history files, with their links to known voters.
-- uses: history_type_rows
SELECT r.*, created, v.ncid AS voter_ncid
FROM history_type_rows r JOIN source_files USING (file_id) LEFT JOIN voters v ON v.ncid = r.ncid
WHERE data_file_kind = 'history' AND file_status = 0
