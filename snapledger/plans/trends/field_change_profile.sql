-- How often each file's modifications name and remove each field.
-- uses: logged_fields
SELECT c.file_id, coalesce(field, '') AS field, count(*) AS change_count, count(DISTINCT c.ncid) AS voter_count,
       count(field) FILTER (value IS NULL OR value = '') AS removed_count,
       count(*) / (SELECT count(*) FROM voter_changes m WHERE m.file_id = c.file_id AND m.op_code = 'M') AS share
FROM voter_changes c LEFT JOIN logged_fields f ON f.change_id = c.change_id
WHERE c.op_code = 'M'
GROUP BY c.file_id, f.field
