-- The voters left after each of six filters.
-- uses: facet_refresh
WITH voters_passing AS (
    SELECT list_position([
        status_cd = 'A' IS TRUE, age BETWEEN 18 AND 64 IS TRUE, race_ethnicity_code IN ('B', 'H', 'W') IS TRUE,
        gender_code = 'F' IS TRUE, party_cd = 'DEM' IS TRUE, county_id = 41 IS TRUE, false
    ], false) AS first_failed
    FROM facet_refresh
)
SELECT step, field, (SELECT count(*) FROM voters_passing WHERE first_failed > step) AS voter_count
FROM (VALUES (0, ''), (1, 'status_cd'), (2, 'age'), (3, 'race_ethnicity_code'),
             (4, 'gender_code'), (5, 'party_cd'), (6, 'county_id')) AS steps(step, field)
