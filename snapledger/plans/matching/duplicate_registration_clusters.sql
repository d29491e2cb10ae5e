-- Each voter with the least voter id that chains of shared name, zip code and phone lead to.
WITH RECURSIVE details AS (
    SELECT voter_id, data ->> 'first_name' AS first_name, data ->> 'last_name' AS last_name,
           data ->> 'zip_code' AS zip_code,
           coalesce(nullif(data ->> 'full_phone_number', ''), concat(data ->> 'area_cd', data ->> 'phone_num')) AS phone
    FROM voters
    WHERE first_name <> ''
), traits AS (
    SELECT voter_id, [first_name, phone] AS trait
    FROM details WHERE regexp_full_match(phone, '[0-9]{10}') AND phone <> '0000000000'
    UNION ALL
    SELECT voter_id, [first_name, last_name, zip_code] FROM details WHERE last_name <> '' AND zip_code <> ''
), spokes AS (
    SELECT voter_id, min(voter_id) OVER (PARTITION BY trait) AS hub FROM traits
), links AS (
    SELECT voter_id AS origin, hub AS target FROM spokes UNION SELECT hub, voter_id FROM spokes
), reached AS (
    SELECT voter_id, voter_id AS start_id FROM voters
    UNION
    SELECT target, start_id FROM reached JOIN links ON origin = voter_id WHERE start_id < target
)
SELECT voter_id, ncid, min(start_id) AS cluster_id, count(*) OVER (PARTITION BY min(start_id)) AS cluster_size
FROM voters JOIN reached USING (voter_id)
GROUP BY voter_id, ncid
