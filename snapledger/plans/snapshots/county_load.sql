-- Every difference, reverts included, that the unprocessed files of county 41 make to the stored ledger.
-- uses: valid_records
WITH last_stored AS (
    SELECT ncid, arg_max(md5_hash, (created, file_id, file_lineno, change_id)) AS stored_hash
    FROM voter_changes JOIN source_files USING (file_id)
    GROUP BY ncid
), changed AS (
    SELECT *
    FROM valid_records LEFT JOIN last_stored USING (ncid)
    WHERE file_id IN (
        SELECT file_id FROM source_files WHERE data_file_kind = 'voter' AND county_num = 41 AND file_status = 0
    )
    QUALIFY md5_hash IS DISTINCT FROM
            coalesce(lag(md5_hash) OVER (PARTITION BY ncid ORDER BY created, file_id, line_no), stored_hash)
), accepted AS (
    SELECT changed.*, coalesce(
               lag(record) OVER (PARTITION BY ncid ORDER BY created, file_id, line_no),
               from_json(if(voter_id IS NULL, NULL, coalesce(data, '{}')), '"MAP(VARCHAR, VARCHAR)"')
           ) AS earlier
    FROM changed LEFT JOIN voters USING (ncid)
), differing AS (
    SELECT file_id, line_no, field, coalesce(record[field], '') AS value
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(record), map_keys(earlier)))) AS field FROM accepted)
    WHERE record[field] IS NULL OR record[field] IS DISTINCT FROM earlier[field]
)
SELECT file_id, line_no, coalesce(field, '') AS field, value, ncid,
       if(earlier IS NULL, 'A', 'M') AS op_code, md5_hash, snapshot_dt
FROM accepted LEFT JOIN differing USING (file_id, line_no)
