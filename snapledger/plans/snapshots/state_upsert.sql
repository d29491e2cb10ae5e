-- Every voter's record after the nightly load.
-- uses: unprocessed_voter_files AS chosen, unseen_above_marks AS accepted
WITH newest AS (
    SELECT ncid, record FROM accepted
    QUALIFY row_number() OVER (PARTITION BY ncid ORDER BY created DESC, file_id DESC, line_no DESC) = 1
), merged AS (
    SELECT ncid, coalesce(record, from_json(data, '"MAP(VARCHAR, VARCHAR)"')) AS kept,
           if(cardinality(kept) > 0, kept, MAP {'': NULL}) AS shown,
           CASE WHEN record IS NULL THEN 'kept' WHEN voter_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
    FROM voters FULL JOIN newest USING (ncid)
)
SELECT ncid, unnest(map_keys(shown)) AS field, unnest(map_values(shown)) AS value, origin
FROM merged
