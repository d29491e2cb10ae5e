-- One row per voter and facet, with its value as text; `code` has '' in place of null.
-- uses: facet_refresh
SELECT ncid, facet, value, coalesce(value, '') AS code
FROM (SELECT COLUMNS(* EXCLUDE (voter_id))::VARCHAR FROM facet_refresh)
UNPIVOT INCLUDE NULLS (value FOR facet IN (COLUMNS(* EXCLUDE (ncid))))
