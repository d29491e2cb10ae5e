-- The rows of each appended table, with and without the text of processed files.
WITH processed AS (SELECT file_id FROM source_files WHERE file_status = 2)
SELECT 'voter_changes' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM voter_changes
UNION ALL
SELECT 'voter_history', count(*), count(*) FROM voter_history
UNION ALL
SELECT 'snapshot_lines', count(*), count(*) FILTER (file_id NOT IN (FROM processed)) FROM snapshot_lines
UNION ALL
SELECT 'history_rows', count(*), count(*) FILTER (file_id NOT IN (FROM processed)) FROM history_rows
