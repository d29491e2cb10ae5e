-- The roll by party and status at each snapshot date, replayed anew for every date.
-- uses: numbered_changes
WITH changes AS (
    SELECT *, (snapshot_dt AT TIME ZONE 'UTC')::DATE AS day FROM numbered_changes
), rolls AS (
    SELECT as_of, ncid,
           arg_max_null(record['party_cd'], version_no) FILTER (map_contains(record, 'party_cd')) AS party,
           arg_max_null(record['status_cd'], version_no) FILTER (map_contains(record, 'status_cd')) AS status
    FROM (SELECT DISTINCT day AS as_of FROM changes) JOIN changes ON day <= as_of
    GROUP BY as_of, ncid
)
SELECT as_of, coalesce(party, '') AS party_cd, coalesce(status, '') AS status_cd, count(*) AS voter_count
FROM rolls
GROUP BY ALL
