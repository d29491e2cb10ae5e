-- The cleaned cells of each line that fits its header or can be repaired, without the empty ones.
-- uses: line_shapes
WITH paired AS (
    SELECT file_id, line_no,
           generate_subscripts(names, 1) AS place,
           unnest(names) AS name,
           unnest(cells[:45] || cells[46 + surplus:]) AS cell
    FROM line_shapes
    WHERE surplus IN (0, 1, 3)
), cleaned AS (
    SELECT file_id, line_no, place,
           list_transform([name, cell], lambda raw: if(raw = chr(0), '', regexp_replace(
               trim(raw, '"'), '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'
           ))) AS pair
    FROM paired
    WHERE name IS NOT NULL
)
SELECT file_id, line_no, lower(pair[1]) AS field, arg_max(pair[2], place) AS value
FROM cleaned
WHERE pair[2] <> ''
GROUP BY ALL
