-- The MD5 of each parsed record's bencoded fields, without its date.
-- uses: snapshot_parse_lines
SELECT file_id, line_no,
       max(value) FILTER (field = 'ncid') AS ncid,
       md5(concat(
           'd',
           string_agg(length(field) || ':' || field || length(value) || ':' || value, '' ORDER BY field)
               FILTER (field <> 'snapshot_dt'),
           'e'
       )) AS md5_hash
FROM line_shapes LEFT JOIN snapshot_parse_lines USING (file_id, line_no)
WHERE surplus IN (0, 1, 3)
GROUP BY file_id, line_no
