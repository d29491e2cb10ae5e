-- The voters left after each step of each requested drilldown.
-- uses: request_failures
WITH invalid AS (
    SELECT request_id FROM requested_filters WHERE malformed
), steps AS (
    SELECT request_id, 0 AS step, '' AS field FROM web_requests WHERE page IN ('drilldown', 'sample')
    UNION ALL
    SELECT request_id, step, field FROM requested_filters WHERE request_id NOT IN (FROM invalid)
)
SELECT *, CASE WHEN request_id NOT IN (FROM invalid) THEN (SELECT count(*) FROM voters) - (
    SELECT count(*) FROM request_failures f WHERE f.request_id = steps.request_id AND failed_step <= step
) END AS voter_count
FROM steps
