-- The first record of each voter and fingerprint in arrival order, beside the accepted one before it.
SELECT *, lag(record) OVER (PARTITION BY ncid ORDER BY created, file_id, line_no) AS earlier
FROM (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY ncid, md5_hash ORDER BY created, file_id, line_no) = 1
)
