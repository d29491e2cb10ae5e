-- The valid records, each with its typed fields as a map of text.
-- uses: checked_records
WITH typed AS (
    SELECT file_id, line_no,
           list((field, CASE
               WHEN field IN ('county_id', 'age', 'birth_age', 'birth_year') THEN try_cast(value AS INTEGER)::VARCHAR
               WHEN field = 'registr_dt' THEN value[:10]
               ELSE value
           END)) FILTER (field NOT IN ('snapshot_dt', 'drivers_lic', 'confidential_ind'))
           || [('drivers_lic', bool_or(field = 'drivers_lic' AND value IN ('Y', 'y'))::VARCHAR),
               ('confidential_ind', bool_or(field = 'confidential_ind' AND value IN ('Y', 'y'))::VARCHAR)] AS entries
    FROM snapshot_parse_lines
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, created, ncid, md5_hash, snapshot_dt, map_from_entries(entries) AS record
FROM checked_records JOIN typed USING (file_id, line_no)
WHERE ncid IS NOT NULL AND well_typed
