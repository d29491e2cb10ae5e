-- Every modification of a field to anything but '', with the value before it and the voter's name and age.
-- uses: replay_current
WITH summaries AS (
    SELECT ncid, map_from_entries(list((field, value))) AS replay FROM replay_current GROUP BY ncid
)
SELECT ncid, field, change_id, version_no,
       lag(value, 1, '') OVER (PARTITION BY ncid, field ORDER BY version_no) AS old_value,
       value AS new_value, snapshot_dt AS changed_at,
       concat(replay['first_name'], ' ', replay['midl_name'], ' ', replay['last_name']) AS full_name,
       if(map_contains(replay, 'age'), replay['age'], '') AS age
FROM logged_fields JOIN summaries USING (ncid)
QUALIFY op_code = 'M' AND value IS DISTINCT FROM ''
