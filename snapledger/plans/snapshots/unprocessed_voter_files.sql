-- The voter files that wait to be loaded.
SELECT file_id FROM source_files WHERE data_file_kind = 'voter' AND file_status = 0
