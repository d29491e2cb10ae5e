-- The changes of facets other than age between each voter's records.
-- uses: valid_records
WITH records AS (
    SELECT *, MAP {
        'party_cd': record['party_cd'],
        'county_id': record['county_id'],
        'race_ethnicity_code': if(record['ethnic_code'] = 'HL', 'H', record['race_code']),
        'status_cd': record['status_cd'],
        'birth_state': coalesce(record['birth_state'], record['birth_place']),
        'gender_code': coalesce(record['gender_code'], record['sex_code']),
        'res_city_desc': record['res_city_desc'],
        'zip_code': record['zip_code']
    } AS facets
    FROM valid_records
)
SELECT file_id, line_no, facet, ncid, lag(new_value) OVER timeline AS old_value, new_value, snapshot_dt
FROM (SELECT *, unnest(map_keys(facets)) AS facet, unnest(map_values(facets)) AS new_value FROM records)
WINDOW timeline AS (PARTITION BY ncid, facet ORDER BY snapshot_dt, created, file_id, line_no)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
