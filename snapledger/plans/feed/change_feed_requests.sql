-- The first page of the feed for each valid change query.
-- uses: field_news
WITH asked AS (
    SELECT request_id,
           [p.value FOR p IN params IF p.name = 'changed'][-1] AS field,
           coalesce([p.value FOR p IN params IF p.name = 'new'][-1], '') AS wanted,
           coalesce([p.value FOR p IN params IF p.name = 'limit'][-1], '10') AS limit_text,
           if(regexp_full_match(limit_text, '[+-]?[0-9]+'), try_cast(limit_text AS INTEGER), NULL) AS row_limit
    FROM web_requests
    WHERE page = 'changes'
), latest AS (
    SELECT * FROM asked JOIN field_news USING (field)
    WHERE row_limit >= 0 AND (wanted = '' OR wanted = new_value)
    QUALIFY version_no = max(version_no) OVER (PARTITION BY request_id, ncid)
)
SELECT request_id, ncid, old_value, new_value, changed_at, full_name, age,
       row_number() OVER (PARTITION BY request_id ORDER BY voter_id) AS seq
FROM latest JOIN voters USING (ncid)
QUALIFY row_limit = 0 OR seq <= row_limit
