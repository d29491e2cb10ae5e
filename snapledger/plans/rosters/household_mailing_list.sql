-- The active voters by five-digit zip code and normalized home address.
WITH records AS (
    SELECT voter_id, ncid, map_from_entries(
        [entry FOR entry IN map_entries(from_json(data, '"MAP(VARCHAR, VARCHAR)"')) IF entry.value <> '']
    ) AS r
    FROM voters
), residents AS (
    SELECT voter_id, ncid, r['party_cd'] AS party, left(r['zip_code'], 5) AS zip5,
           concat_ws(' ', r['first_name'], coalesce(r['midl_name'], r['middle_name']), r['last_name']) AS full_name,
           coalesce(r['res_street_address'], concat_ws(
               ' ', r['house_num'], r['half_code'], r['street_dir'], r['street_name'], r['street_type_cd'],
               r['street_sufx_cd'], '#' || r['unit_num']
           )) AS written,
           translate(trim(regexp_replace(written, '[\pZ\x09-\x0d\x1c-\x1f\x{85}]+', ' ', 'g'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address
    FROM records
    WHERE r['status_cd'] = 'A'
)
SELECT zip5, address, count(*) AS voter_count, arg_min(ncid, voter_id) AS contact_ncid,
       arg_min(full_name, voter_id) AS contact_name,
       CASE WHEN count(DISTINCT party) = 1 AND bool_and(party IS NOT NULL) THEN any_value(party) END AS party_cd
FROM residents
WHERE address <> '' AND regexp_full_match(zip5, '[0-9]{5}')
GROUP BY zip5, address
