-- The last value of each field at the start of 2016 in New York.
-- uses: logged_fields
SELECT ncid, field, value, snapshot_dt AS set_at
FROM logged_fields
WHERE snapshot_dt <= TIMESTAMPTZ '2016-01-01 05:00:00+00'
QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid, field)
