-- All voter files.
SELECT file_id FROM source_files WHERE data_file_kind = 'voter'
