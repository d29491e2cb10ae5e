-- The last line of each file that left a change or a problem behind.
WITH traces AS (
    SELECT file_id,
           (SELECT max(file_lineno) FROM voter_changes c WHERE c.file_id = f.file_id) AS last_change_line,
           (SELECT max(last_line_no) FROM bad_line_ranges r WHERE r.filename = f.filename) AS last_bad_line
    FROM source_files f
)
SELECT *, coalesce(greatest(last_change_line, last_bad_line), 0) AS mark
FROM traces
