-- Each voter's versions when a record is compared only with the one directly before it.
-- uses: valid_records
WITH changed AS (
    SELECT * FROM valid_records
    QUALIFY md5_hash IS DISTINCT FROM lag(md5_hash) OVER (PARTITION BY ncid ORDER BY created, file_id, line_no)
)
SELECT file_id, line_no, ncid,
       row_number() OVER (PARTITION BY ncid ORDER BY created, file_id, line_no) AS version_no,
       if(version_no = 1, 'A', 'M') AS op_code, md5_hash, snapshot_dt,
       row_number() OVER (PARTITION BY ncid, md5_hash ORDER BY created, file_id, line_no) > 1 AS is_revert
FROM changed
