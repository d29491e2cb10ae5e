-- The count after each step of each valid request, from the saved counts where they have its filter set.
-- uses: drilldown_requests, requested_members, saved_sets
WITH asked AS (
    SELECT request_id, step, field, voter_count AS fresh_count, coalesce((
               SELECT list(member ORDER BY member) FROM requested_members m
               WHERE m.request_id = d.request_id AND m.step <= d.step
           ), []) AS filter_set
    FROM drilldown_requests d
    WHERE voter_count IS NOT NULL
)
SELECT request_id, step, field,
       CASE WHEN saved_count IS NOT NULL THEN 'saved'
            WHEN row_number() OVER (PARTITION BY filter_set ORDER BY requested_at, request_id, step) = 1 THEN 'computed'
            ELSE 'reused' END AS origin,
       coalesce(saved_count, fresh_count) AS voter_count
FROM asked JOIN web_requests USING (request_id) LEFT JOIN saved_sets USING (filter_set)
