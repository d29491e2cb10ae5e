-- The active voters of county 41 who moved there, with their last arrival and their contact details.
-- uses: county_moves, facet_refresh, contact_roster
SELECT ncid, snapshot_dt AS moved_at, origin AS from_county_id, label AS from_county_label,
       full_name, party_label, address, city, contact_roster.zip_code, phone
FROM county_moves
JOIN facet_refresh USING (ncid)
JOIN contact_roster USING (ncid)
LEFT JOIN code_labels ON facet = 'county_id' AND code = origin::VARCHAR
WHERE destination = 41 AND county_id = 41 AND status_cd = 'A'
QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid)
