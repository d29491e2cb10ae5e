-- Changes of precinct by day and route, told apart by whether the replayed home changed as well.
-- uses: numbered_changes
WITH mentions AS (
    SELECT ncid, version_no, snapshot_dt, field,
           CASE WHEN map_contains(record, field) THEN coalesce(record[field], '') END AS mentioned
    FROM numbered_changes, unnest([
        'county_id', 'precinct_abbrv', 'zip_code', 'res_street_address', 'house_num', 'half_code', 'street_dir',
        'street_name', 'street_type_cd', 'street_sufx_cd', 'unit_num'
    ]) AS fields(field)
), replayed AS (
    SELECT *, last_value(mentioned IGNORE NULLS) OVER (PARTITION BY ncid, field ORDER BY version_no) AS value
    FROM mentions
), versions AS (
    SELECT ncid, version_no, snapshot_dt, map_from_entries(list((field, value))) AS r
    FROM replayed
    WHERE value <> ''
    GROUP BY ALL
), places AS (
    SELECT ncid, version_no, snapshot_dt, r['county_id'] AS county_id, r['precinct_abbrv'] AS precinct,
           coalesce(r['res_street_address'], concat_ws(
               ' ', r['house_num'], r['half_code'], r['street_dir'], r['street_name'], r['street_type_cd'],
               r['street_sufx_cd'], '#' || r['unit_num']
           )) AS written,
           translate(trim(regexp_replace(written, '[\pZ\x09-\x0d\x1c-\x1f\x{85}]+', ' ', 'g'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address,
           nullif(regexp_extract(r['zip_code'], '^[0-9]{5}'), '') || nullif(address, '') AS home
    FROM versions
    WHERE county_id IS NOT NULL AND precinct IS NOT NULL
), steps AS (
    SELECT make_timestamp(epoch_us(snapshot_dt))::DATE AS changed_on,
           lag(county_id) OVER voter AS old_county_id, lag(precinct) OVER voter AS old_precinct,
           county_id AS new_county_id, precinct AS new_precinct, home = lag(home) OVER voter AS stayed
    FROM places
    WINDOW voter AS (PARTITION BY ncid ORDER BY version_no)
)
SELECT * EXCLUDE (stayed), count(*) FILTER (stayed) AS reassigned, count(*) FILTER (NOT stayed) AS moved,
       count(*) FILTER (stayed IS NULL) AS unclear
FROM steps
WHERE old_county_id <> new_county_id OR old_precinct <> new_precinct
GROUP BY ALL
