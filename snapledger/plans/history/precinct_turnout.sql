-- Registered voters and votes by precinct, with the whole roll replayed for each election day.
-- uses: numbered_changes
WITH votes AS (
    SELECT DISTINCT election_lbl, ncid, true AS voted FROM voter_history
), rolls AS (
    SELECT election_lbl, ncid,
           arg_max_null(record['county_id'], version_no) FILTER (map_contains(record, 'county_id')) AS county,
           arg_max_null(record['precinct_abbrv'], version_no) FILTER (map_contains(record, 'precinct_abbrv')) AS place,
           arg_max_null(record['status_cd'], version_no) FILTER (map_contains(record, 'status_cd'))
               IN ('A', 'I', 'S') AS registered
    FROM (SELECT DISTINCT election_lbl FROM votes)
    JOIN numbered_changes ON (snapshot_dt AT TIME ZONE 'UTC')::DATE <= election_lbl
    GROUP BY election_lbl, ncid
)
SELECT election_lbl, coalesce(county, '') AS county_id, coalesce(place, '') AS precinct_abbrv,
       count(*) FILTER (registered) AS registered_count,
       count(*) FILTER (voted AND registered) AS voted_count,
       count(*) FILTER (voted AND registered IS NOT TRUE) AS unmatched_count,
       voted_count / nullif(registered_count, 0) AS turnout
FROM rolls FULL JOIN votes USING (election_lbl, ncid)
WHERE registered OR voted
GROUP BY 1, 2, 3
