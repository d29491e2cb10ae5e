-- The waiting history rows, typed, each with its first problem.
WITH blanked AS (
    SELECT file_id, line_no,
           regexp_replace(coalesce(COLUMNS(* EXCLUDE (file_id, line_no)), ''), '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '')
    FROM history_rows
), typed AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(county_id, padded_number, 1) AS SMALLINT) AS county_id,
        try_cast(regexp_extract(voted_county_id, padded_number, 1) AS SMALLINT) AS voted_county_id,
        CASE WHEN regexp_full_match(election_lbl, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2}')
                  AND NOT contains(election_lbl, '0000')
             THEN try_strptime(election_lbl, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS election_lbl
    )
    FROM (
        SELECT *, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]*([+-]?[0-9]+)[\t-\r\x1c-\x1f\x{85}\p{Z}]*$' AS padded_number
        FROM blanked
    )
)
SELECT * EXCLUDE (padded_number),
       CASE WHEN ncid = '' OR election_desc = '' THEN 'no_key'
            WHEN county_id IS NULL OR voted_county_id IS NULL THEN 'bad_county'
            WHEN election_lbl IS NULL THEN 'bad_date' END AS problem
FROM typed
