-- The voters, changes and fields that a replay keeps at the start of 2012, 2016 and 2020 in New York.
-- uses: numbered_changes
WITH moments AS (
    SELECT (year || '-01-01 05:00:00+00')::TIMESTAMPTZ AS moment FROM (VALUES (2012), (2016), (2020)) AS years(year)
), mentions AS (
    SELECT moment, ncid, version_no, unnest(if(cardinality(record) = 0, [NULL], map_keys(record))) AS field
    FROM moments JOIN numbered_changes ON snapshot_dt <= moment
), kept AS (
    SELECT moment, ncid, field, max(version_no) AS version_no FROM mentions GROUP BY ALL
)
SELECT moment, count(DISTINCT ncid) AS voter_count, count(DISTINCT version_no || ':' || ncid) AS change_count,
       count(field) AS field_count
FROM moments LEFT JOIN kept USING (moment)
GROUP BY moment
