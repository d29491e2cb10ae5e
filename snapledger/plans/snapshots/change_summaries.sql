-- One row per change of the table `accepted`, with its number of fields.
-- uses: field_differences
SELECT file_id, line_no, ncid, op_code, md5_hash, snapshot_dt, (count(*) FILTER (field <> ''))::INTEGER AS field_count
FROM field_differences
GROUP BY ALL
