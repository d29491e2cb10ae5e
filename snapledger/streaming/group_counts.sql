-- The number of voters per county, party and status in the replay of the whole log.
-- uses: replay_current
WITH members AS (
    SELECT ncid,
           coalesce(max(value) FILTER (field = 'county_id'), '') AS county_id,
           coalesce(max(value) FILTER (field = 'party_cd'), '') AS party_cd,
           coalesce(max(value) FILTER (field = 'status_cd'), '') AS status_cd
    FROM (SELECT DISTINCT ncid FROM voter_changes) LEFT JOIN replay_current USING (ncid)
    GROUP BY ncid
)
SELECT county_id, party_cd, status_cd, count(*) AS voter_count FROM members GROUP BY ALL
