-- Each voter's first add in stored order, patched by the modifications stored after it.
-- uses: logged_fields
WITH stored AS (
    SELECT ncid, change_id, op_code, row_number() OVER (ORDER BY created, file_id, file_lineno, change_id) AS turn
    FROM voter_changes JOIN source_files USING (file_id)
), effective AS (
    SELECT change_id, turn, min(turn) FILTER (op_code = 'A') OVER (PARTITION BY ncid) AS added
    FROM stored
    QUALIFY turn = added OR (turn > added AND op_code = 'M')
)
SELECT ncid, field, arg_max_null(value, turn) AS value
FROM logged_fields JOIN effective USING (change_id)
GROUP BY ncid, field
