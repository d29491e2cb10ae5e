-- The stored bad lines as runs of consecutive lines.
WITH runs AS (
    SELECT *, line_no - dense_rank() OVER (PARTITION BY filename, message, is_warning ORDER BY line_no) AS run
    FROM bad_lines
)
SELECT filename, min(line_no) AS first_line_no, max(line_no) AS last_line_no, message, is_warning,
       arg_min(line, line_no) AS example_line
FROM runs
GROUP BY filename, message, is_warning, run
