-- The last value of each field when each voter's last two changes are left out.
-- uses: logged_fields
SELECT ncid, field, value
FROM logged_fields f
WHERE version_no <= (SELECT count(*) - 2 FROM voter_changes c WHERE c.ncid = f.ncid)
QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid, field)
