-- The changes whose county number differs from the voter's number before.
-- uses: logged_fields
SELECT ncid, version_no, snapshot_dt, destination,
       lag(destination) OVER (PARTITION BY ncid ORDER BY version_no) AS origin
FROM (
    SELECT *, try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER) AS destination
    FROM logged_fields
    WHERE field = 'county_id'
)
WHERE destination IS NOT NULL
QUALIFY origin <> destination
