-- The replayed record of each voter who has none stored.
-- uses: replay_current
SELECT voter_id, coalesce(field, '') AS field, value, ncid
FROM voters LEFT JOIN replay_current USING (ncid)
WHERE data IS NULL
