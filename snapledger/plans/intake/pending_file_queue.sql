-- The unprocessed files in load order, with the lines ahead of each.
WITH sized AS (
    SELECT *, (SELECT count(*) FROM snapshot_lines l WHERE l.file_id = f.file_id)
              + (SELECT count(*) FROM history_rows r WHERE r.file_id = f.file_id) AS line_count
    FROM source_files f
    WHERE file_status = 0
)
SELECT file_id, data_file_kind, county_num,
       (row_number() OVER queue)::INTEGER AS seq,
       (row_number() OVER (PARTITION BY data_file_kind, county_num ORDER BY created, file_id))::INTEGER AS county_seq,
       line_count,
       (sum(line_count) OVER queue - line_count)::BIGINT AS lines_ahead
FROM sized
WINDOW queue AS (PARTITION BY data_file_kind ORDER BY created, file_id)
