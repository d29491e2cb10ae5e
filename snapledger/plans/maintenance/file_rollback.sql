-- The records of the voters that the last processed voter file or a later one touched, without those files.
-- uses: logged_fields
WITH undone AS (
    SELECT max(file_id) FROM source_files WHERE data_file_kind = 'voter' AND file_status = 2
), touched AS (
    SELECT ncid, count(*) FILTER (file_id >= (FROM undone)) AS changes_removed, count(*) AS changes
    FROM voter_changes
    GROUP BY ncid
), rebuilt AS (
    SELECT ncid, field, arg_max_null(value, version_no) AS value
    FROM logged_fields
    WHERE file_id < (FROM undone)
    GROUP BY ncid, field
)
SELECT ncid, coalesce(field, '') AS field, value, changes = changes_removed AS dropped, changes_removed
FROM touched LEFT JOIN rebuilt USING (ncid)
WHERE changes_removed > 0
