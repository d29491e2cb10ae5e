-- The number of voters for every combination of values of every subset of five facets.
-- uses: facet_refresh
SELECT status_cd, party_cd, gender_code, race_ethnicity_code, county_id,
       (5 - bit_count(grouping(status_cd, party_cd, gender_code, race_ethnicity_code, county_id)))::INTEGER AS depth,
       count(*) AS voter_count
FROM facet_refresh
GROUP BY CUBE (status_cd, party_cd, gender_code, race_ethnicity_code, county_id)
HAVING depth = list_count([status_cd, party_cd, gender_code, race_ethnicity_code, county_id::VARCHAR])
