-- The switches between parties per year.
-- uses: logged_fields
WITH parties AS (
    SELECT *, coalesce(value, '') AS new_party,
           lag(coalesce(value, '')) OVER (PARTITION BY ncid ORDER BY version_no) AS old_party
    FROM logged_fields
    WHERE field = 'party_cd'
)
SELECT year(snapshot_dt AT TIME ZONE 'UTC')::INTEGER AS change_year, old_party, new_party,
       count(*) AS switch_count, count(DISTINCT ncid) AS voter_count
FROM parties
WHERE op_code = 'M' AND old_party <> new_party
GROUP BY ALL
