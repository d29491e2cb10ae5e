-- The first ten voters whose party ever changed to UNA.
-- uses: field_news
WITH latest AS (
    SELECT * FROM field_news
    WHERE field = 'party_cd' AND new_value = 'UNA'
    QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid)
)
SELECT ncid, old_value, new_value, changed_at, full_name, age, row_number() OVER (ORDER BY voter_id) AS seq
FROM latest JOIN voters USING (ncid)
QUALIFY seq <= 10
