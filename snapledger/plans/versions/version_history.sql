-- The full record after each change: every value holds until its field is named again.
-- uses: logged_fields
WITH spans AS (
    SELECT ncid, field, value, version_no AS first_no,
           lead(version_no, 1, versions + 1) OVER (PARTITION BY ncid, field ORDER BY version_no) AS stop_no
    FROM logged_fields JOIN (SELECT ncid, count(*) AS versions FROM voter_changes GROUP BY ncid) USING (ncid)
), records AS (
    SELECT ncid, version_no,
           max(value) FILTER (field = 'last_name') AS last_name,
           max(value) FILTER (field = 'party_cd') AS party_cd,
           max(value) FILTER (field = 'status_cd') AS status_cd,
           max(value) FILTER (field = 'county_id') AS county_id,
           max(value) FILTER (field = 'zip_code') AS zip_code,
           count(*) FILTER (value <> '') AS live_fields
    FROM (SELECT *, unnest(range(first_no, stop_no)) AS version_no FROM spans)
    GROUP BY ncid, version_no
)
SELECT change_id, ncid, version_no, snapshot_dt AS valid_from,
       lead(snapshot_dt) OVER (PARTITION BY ncid ORDER BY version_no) AS valid_to,
       last_name, party_cd, status_cd, county_id, zip_code, coalesce(live_fields, 0)::INTEGER AS field_count
FROM numbered_changes LEFT JOIN records USING (ncid, version_no)
