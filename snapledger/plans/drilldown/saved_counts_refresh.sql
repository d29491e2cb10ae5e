-- Each saved count beside the number of voters who meet its filter set today.
-- uses: facet_refresh
WITH sets AS (
    SELECT *, from_json(qs_filters, '{
        "status_cd": "VARCHAR", "party_cd": "VARCHAR", "gender_code": "VARCHAR", "birth_state": "VARCHAR",
        "res_city_desc": "VARCHAR", "zip_code": "VARCHAR", "county_id": "VARCHAR",
        "race_ethnicity_code__in": ["VARCHAR"], "age__gte": "BIGINT", "age__lte": "BIGINT"
    }') AS wanted
    FROM saved_counts
)
SELECT saved_id, voter_count AS old_count, (
    SELECT count(*) FROM facet_refresh
    WHERE (wanted.status_cd IS NULL OR status_cd = wanted.status_cd)
      AND (wanted.party_cd IS NULL OR party_cd = wanted.party_cd)
      AND (wanted.gender_code IS NULL OR gender_code = wanted.gender_code)
      AND (wanted.birth_state IS NULL OR birth_state = wanted.birth_state)
      AND (wanted.res_city_desc IS NULL OR res_city_desc = wanted.res_city_desc)
      AND (wanted.zip_code IS NULL OR zip_code = wanted.zip_code)
      AND (wanted.county_id IS NULL OR county_id = wanted.county_id::INTEGER)
      AND (wanted.race_ethnicity_code__in IS NULL
           OR list_contains(wanted.race_ethnicity_code__in, race_ethnicity_code))
      AND (wanted.age__gte IS NULL OR age >= wanted.age__gte)
      AND (wanted.age__lte IS NULL OR age <= wanted.age__lte)
) AS voter_count
FROM sets
