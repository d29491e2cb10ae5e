-- The rows and the distinct identities of the three tables that loads compare with.
WITH identities AS (
    SELECT 'voters' AS table_name, ncid, '' AS identity FROM voters
    UNION ALL SELECT 'voter_changes', ncid, md5_hash FROM voter_changes
    UNION ALL SELECT 'voter_history', ncid, election_desc FROM voter_history
), per_voter AS (
    SELECT table_name, count(*) AS n_rows, count(DISTINCT identity) AS n FROM identities GROUP BY table_name, ncid
)
SELECT table_name, coalesce(sum(n_rows), 0)::BIGINT AS row_count, coalesce(sum(n), 0)::BIGINT AS identity_count,
       coalesce(max(n), 0) AS most_of_one_voter
FROM (VALUES ('voters'), ('voter_changes'), ('voter_history')) AS names(table_name)
LEFT JOIN per_voter USING (table_name)
GROUP BY table_name
