-- Each waiting line's cells beside those of its file's header.
SELECT file_id, line_no, line, created, filename,
       string_split(header_line, chr(9)) AS names,
       string_split(line, chr(9)) AS cells,
       len(cells) - len(names) AS surplus
FROM snapshot_lines JOIN source_files USING (file_id)
WHERE header_line IS NOT NULL
