-- The stored records of the active, unaffiliated voters of at most 49.
-- uses: facet_refresh
SELECT voter_id, unnest(map_keys(record)) AS field, unnest(map_values(record)) AS value, ncid
FROM (SELECT voter_id, from_json(data, '"MAP(VARCHAR, VARCHAR)"') AS record FROM voters)
JOIN facet_refresh USING (voter_id)
WHERE party_cd = 'UNA' AND status_cd = 'A' AND age <= 49
