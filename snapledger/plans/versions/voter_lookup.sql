-- The stored, the replayed and the last but one record of the placeholder id and of the first and the last voter.
-- uses: logged_fields
WITH keys AS (
    SELECT unnest(list_distinct(['ZZ000000', 'zz000000', arg_min(ncid, voter_id), arg_max(ncid, voter_id)])) AS ncid
    FROM voters
), counted AS (
    SELECT ncid, count(change_id) AS change_count FROM keys LEFT JOIN voter_changes USING (ncid) GROUP BY ncid
), stored AS (
    SELECT ncid, entry.key AS field, entry.value AS stored_value
    FROM (
        SELECT ncid, unnest(map_entries(from_json(data, '"MAP(VARCHAR, VARCHAR)"'))) AS entry
        FROM voters JOIN keys USING (ncid)
    )
), replayed AS (
    SELECT ncid, field, arg_max_null(value, version_no) AS current_value,
           arg_max_null(value, version_no) FILTER (version_no < change_count) AS earlier_value
    FROM logged_fields JOIN counted USING (ncid)
    GROUP BY ncid, field
)
SELECT ncid, coalesce(field, '') AS field, voter_id, change_count, stored_value, current_value, earlier_value
FROM counted
LEFT JOIN voters USING (ncid)
LEFT JOIN (FROM stored FULL JOIN replayed USING (ncid, field)) USING (ncid)
