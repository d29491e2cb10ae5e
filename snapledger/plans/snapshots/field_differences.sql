-- One row per field of each change, from a table `accepted` of records and their `earlier` ones.
WITH fields AS (
    SELECT *, unnest(list_distinct(list_concat(map_keys(record), map_keys(earlier)))) AS field FROM accepted
), differing AS (
    SELECT file_id, line_no, field,
           CASE WHEN map_contains(record, field) THEN record[field]
                WHEN field NOT IN ('county_id', 'age', 'birth_age', 'birth_year') THEN '' END AS value
    FROM fields
    WHERE earlier IS NULL OR NOT map_contains(earlier, field) OR NOT map_contains(record, field)
       OR (record[field] IS DISTINCT FROM earlier[field] AND field NOT IN ('age', 'load_dt'))
)
SELECT file_id, line_no, coalesce(field, '') AS field, value, ncid,
       if(earlier IS NULL, 'A', 'M') AS op_code, md5_hash, snapshot_dt
FROM accepted LEFT JOIN differing USING (file_id, line_no)
