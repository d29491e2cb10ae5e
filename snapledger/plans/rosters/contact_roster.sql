-- Name, labels, address and phone of each voter who has a record.
WITH records AS (
    SELECT ncid, map_from_entries(
        [entry FOR entry IN map_entries(from_json(data, '"MAP(VARCHAR, VARCHAR)"')) IF entry.value <> '']
    ) AS r
    FROM voters
    WHERE data IS NOT NULL
)
SELECT ncid,
       concat_ws(' ', r['first_name'], coalesce(r['midl_name'], r['middle_name']), r['last_name']) AS full_name,
       race.label AS race_label, gender.label AS gender_label, party.label AS party_label,
       coalesce(r['res_street_address'], concat_ws(' ', r['house_num'], r['street_name'], r['street_type_cd']))
           AS address,
       coalesce(r['res_city_desc'], '') AS city,
       coalesce(r['zip_code'], '') AS zip_code,
       coalesce(r['full_phone_number'], concat_ws(' ', r['area_cd'], r['phone_num'])) AS phone
FROM records
LEFT JOIN code_labels race
    ON race.facet = 'race_ethnicity_code'
    AND race.code = if(r['ethnic_code'] = 'HL', 'H', coalesce(r['race_code'], 'U'))
LEFT JOIN code_labels gender
    ON gender.facet = 'gender_code' AND gender.code = coalesce(r['gender_code'], r['sex_code'], 'U')
LEFT JOIN code_labels party
    ON party.facet = 'party_cd' AND party.code = coalesce(r['party_cd'], 'UNA')
