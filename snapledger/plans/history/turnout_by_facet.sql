-- The share of each group of today's voters that took part in each election.
-- uses: facet_codes
WITH members AS (
    SELECT *, unnest((SELECT list(DISTINCT election_desc) FROM voter_history)) AS election_desc
    FROM facet_codes
    WHERE facet IN ('party_cd', 'gender_code', 'race_ethnicity_code')
)
SELECT election_desc, facet, code, count(*) AS voter_count, count(voted) AS voted_count,
       count(voted) / count(*) AS turnout
FROM members
LEFT JOIN (SELECT DISTINCT ncid, election_desc, true AS voted FROM voter_history) USING (ncid, election_desc)
GROUP BY ALL
