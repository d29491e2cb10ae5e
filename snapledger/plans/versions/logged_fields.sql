-- One row per change and field that it names.
-- uses: numbered_changes
SELECT * EXCLUDE (record), unnest(map_keys(record)) AS field, unnest(map_values(record)) AS value
FROM numbered_changes
