-- Whether and in which order each hand-copied file is registered.
WITH listed AS (
    SELECT DISTINCT path, string_split(path, '/')[-1] AS short_filename,
           nullif(regexp_extract(path, '[0-9]{8}'), '') AS path_date,
           CASE WHEN path IN (SELECT filename FROM source_files) THEN 'repeat'
                WHEN path_date IS NULL THEN 'undated' ELSE 'new' END AS outcome
    FROM landing_files
    WHERE starts_with(path, 'slices/')
)
SELECT *, if(outcome = 'new', row_number() OVER (PARTITION BY outcome ORDER BY path_date, path), NULL) AS load_order
FROM listed
