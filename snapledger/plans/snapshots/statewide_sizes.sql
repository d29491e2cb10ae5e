-- The number of lines of each statewide voter file that has any.
SELECT file_id, created, count(*) AS line_count
FROM source_files JOIN snapshot_lines USING (file_id)
WHERE data_file_kind = 'voter' AND county_num IS NULL
GROUP BY file_id, created
