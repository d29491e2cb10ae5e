-- Each file's status, bad ranges and changes after only the hand-copied folder is queued again.
WITH files AS (
    SELECT *, filename IN (SELECT path FROM landing_files WHERE starts_with(path, 'slices/')) AS requeued,
           (SELECT count(*) FROM bad_line_ranges r WHERE r.filename = f.filename) AS ranges,
           (SELECT count(*) FROM voter_changes c WHERE c.file_id = f.file_id) AS changes_kept
    FROM source_files f
)
SELECT file_id, filename, file_status AS old_status, if(requeued, 0, 3)::SMALLINT AS file_status,
       if(requeued, ranges, 0) AS ranges_cleared, if(requeued, 0, ranges) AS ranges_kept, changes_kept
FROM files
