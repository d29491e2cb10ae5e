-- The active members of the two large parties by each value of the other common filters.
-- uses: facet_refresh
WITH chosen AS (
    SELECT gender_code, race_ethnicity_code, county_id::VARCHAR AS county_id
    FROM facet_refresh WHERE status_cd = 'A' AND party_cd IN ('DEM', 'REP')
), counts AS (
    SELECT facet, code, count(*) AS voter_count
    FROM chosen UNPIVOT (code FOR facet IN (gender_code, race_ethnicity_code, county_id))
    GROUP BY facet, code
)
SELECT facet, code, label, voter_count FROM counts LEFT JOIN code_labels USING (facet, code)
