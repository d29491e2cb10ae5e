-- Each parsed record with its fingerprint, its effective time, and whether all its values can be typed.
-- uses: snapshot_fingerprint
WITH checks AS (
    SELECT file_id, line_no,
           max(try_cast(value[:10] AS DATE)) FILTER (field = 'snapshot_dt') AS snapshot_day,
           bool_and(CASE
               WHEN field IN ('county_id', 'age', 'birth_age', 'birth_year')
                   THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INTEGER) IS NOT NULL
               WHEN field = 'snapshot_dt'
                   THEN regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value[:4] <> '0000'
                        AND try_cast(value[:10] AS DATE) IS NOT NULL
               ELSE true
           END) AS well_typed
    FROM snapshot_parse_lines
    GROUP BY file_id, line_no
)
SELECT file_id, line_no, created, ncid, md5_hash, well_typed,
       coalesce(snapshot_day::TIMESTAMP AT TIME ZONE 'America/New_York', created) AS snapshot_dt
FROM snapshot_fingerprint JOIN source_files USING (file_id) LEFT JOIN checks USING (file_id, line_no)
