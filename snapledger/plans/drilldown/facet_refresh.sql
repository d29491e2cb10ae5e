-- The nine facets of each stored voter.
SELECT voter_id, ncid,
       data ->> 'party_cd' AS party_cd,
       try_cast(regexp_extract(data ->> 'county_id', '^[+-]?[0-9]+$') AS INTEGER) AS county_id,
       if((data ->> 'ethnic_code') = 'HL', 'H', data ->> 'race_code') AS race_ethnicity_code,
       data ->> 'status_cd' AS status_cd,
       coalesce(data ->> 'birth_state', data ->> 'birth_place') AS birth_state,
       coalesce(data ->> 'gender_code', data ->> 'sex_code') AS gender_code,
       try_cast(regexp_extract(coalesce(data ->> 'birth_age', data ->> 'age'), '^[+-]?[0-9]+$') AS INTEGER) AS age,
       data ->> 'res_city_desc' AS res_city_desc,
       data ->> 'zip_code' AS zip_code
FROM voters
