-- Each voter's number of elections, first and last vote, and usual voting method.
WITH facts AS (
    SELECT * FROM voter_history QUALIFY history_id = min(history_id) OVER (PARTITION BY ncid, election_desc)
), methods AS (
    SELECT ncid, voting_method AS usual_method
    FROM facts
    WHERE voting_method <> ''
    GROUP BY ncid, voting_method
    QUALIFY row_number() OVER (PARTITION BY ncid ORDER BY count(*) DESC, voting_method) = 1
)
SELECT ncid, count(history_id) AS election_count, min(election_lbl) AS first_voted, max(election_lbl) AS last_voted,
       usual_method
FROM voters LEFT JOIN facts USING (ncid) LEFT JOIN methods USING (ncid)
GROUP BY ncid, usual_method
