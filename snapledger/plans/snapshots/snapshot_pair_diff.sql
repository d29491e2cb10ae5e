-- The differences between the two largest statewide snapshots.
-- uses: valid_records, statewide_sizes
WITH pair AS (
    SELECT file_id, row_number() OVER (ORDER BY created, file_id) AS side
    FROM (FROM statewide_sizes ORDER BY line_count DESC, file_id LIMIT 2)
    QUALIFY count(*) OVER () = 2
), sides AS (
    SELECT ncid, arg_max(record, line_no) FILTER (side = 1) AS older,
           arg_max(record, line_no) FILTER (side = 2) AS newer
    FROM valid_records JOIN pair USING (file_id)
    GROUP BY ncid
), fields AS (
    SELECT ncid, field, older[field] AS old_value, newer[field] AS new_value
    FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(older), map_keys(newer)))) AS field FROM sides)
    WHERE older IS NOT NULL AND newer IS NOT NULL
)
SELECT ncid, field,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       old_value, new_value
FROM fields
WHERE kind <> 'changed' OR (old_value <> new_value AND field NOT IN ('age', 'load_dt'))
UNION ALL
SELECT ncid, '', if(older IS NULL, 'appeared', 'vanished'), NULL, NULL
FROM sides
WHERE older IS NULL OR newer IS NULL
