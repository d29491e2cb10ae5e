-- The last value of each field of each voter.
-- uses: logged_fields
SELECT ncid, field, value, change_id
FROM logged_fields
QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid, field)
