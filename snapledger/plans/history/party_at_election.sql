-- Each vote with the voter's party and status at the end of election day.
-- uses: numbered_changes
WITH known AS (
    SELECT history_id, h.ncid, voted_party_cd, max(snapshot_dt) AS known_since,
           arg_max_null(record['party_cd'], version_no) FILTER (map_contains(record, 'party_cd')) AS party,
           arg_max_null(record['status_cd'], version_no) FILTER (map_contains(record, 'status_cd')) AS status
    FROM voter_history h
    LEFT JOIN numbered_changes c ON c.ncid = h.ncid AND (snapshot_dt AT TIME ZONE 'UTC')::DATE <= election_lbl
    GROUP BY ALL
)
SELECT history_id, ncid, nullif(party, '') AS party_then, nullif(status, '') AS status_then, known_since,
       nullif(voted_party_cd, '') <> party_then AS crossed
FROM known
