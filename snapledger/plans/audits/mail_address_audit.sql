-- The active voters whose mail goes to another state, or to a zip code under which nobody of their county lives.
WITH records AS (
    SELECT voter_id, ncid, map_from_entries(
        [entry FOR entry IN map_entries(from_json(data, '"MAP(VARCHAR, VARCHAR)"')) IF entry.value <> '']
    ) AS r
    FROM voters
), addresses AS (
    SELECT *, try_cast(regexp_extract(r['county_id'], '^[+-]?[0-9]+$') AS INTEGER) AS county_id,
           nullif(regexp_extract(r['zip_code'], '^[0-9]{5}'), '') AS zip5,
           nullif(regexp_extract(r['mail_zipcode'], '^[0-9]{5}'), '') AS mail_zip5
    FROM records
), zips AS (
    SELECT zip5 AS mail_zip5, list(county_id ORDER BY residents DESC, county_id) AS counties
    FROM (SELECT zip5, county_id, count(*) AS residents FROM addresses WHERE county_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT voter_id, ncid, county_id, r['mail_state'] AS mail_state, mail_zip5, counties[1] AS mail_county_id,
       CASE WHEN r['mail_state'] <> r['state_cd'] THEN 'other_state'
            WHEN mail_zip5 IS NULL THEN 'no_zip'
            WHEN counties IS NULL THEN 'unknown_zip'
            WHEN NOT list_contains(counties, county_id) THEN 'other_county' END AS finding
FROM addresses LEFT JOIN zips USING (mail_zip5)
WHERE r['status_cd'] = 'A' AND coalesce(r['mail_addr1'], r['mail_state'], r['mail_zipcode']) IS NOT NULL
  AND finding IS NOT NULL
