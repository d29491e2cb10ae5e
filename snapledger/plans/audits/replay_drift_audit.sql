-- The logged fields in which a stored record and the replay of its voter's changes differ.
-- uses: replay_current
WITH stored AS (
    SELECT ncid, unnest(map_keys(record)) AS field, nullif(unnest(map_values(record)), '') AS stored_value
    FROM (SELECT ncid, from_json(data, '"MAP(VARCHAR, VARCHAR)"') AS record FROM voters)
), replayed AS (
    SELECT ncid, field, nullif(value, '') AS replayed_value
    FROM replay_current JOIN voters USING (ncid)
    WHERE data IS NOT NULL
)
SELECT ncid, field,
       CASE WHEN stored_value IS NULL THEN 'only_replayed'
            WHEN replayed_value IS NULL THEN 'only_stored' ELSE 'different' END AS kind,
       stored_value, replayed_value
FROM stored FULL JOIN replayed USING (ncid, field)
WHERE stored_value IS DISTINCT FROM replayed_value AND field NOT IN ('age', 'load_dt')
