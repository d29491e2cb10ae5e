-- The problems of waiting lines as runs of consecutive lines.
-- uses: snapshot_quarantine
WITH runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY file_id, message ORDER BY line_no) AS run
    FROM snapshot_quarantine
)
SELECT file_id, min(line_no) AS first_line_no, is_warning, max(line_no) AS last_line_no, filename, message,
       replace(arg_min(line, line_no), chr(0), '\x00') AS example_line
FROM runs JOIN source_files USING (file_id)
GROUP BY file_id, filename, message, is_warning, run
