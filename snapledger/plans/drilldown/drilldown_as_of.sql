-- The voters left after each of four filters, at the start of 2017 and after the whole log.
-- uses: numbered_changes
WITH changes AS (
    SELECT *, 'now' AS population FROM numbered_changes
    UNION ALL
    SELECT *, 'then' FROM numbered_changes WHERE snapshot_dt <= TIMESTAMPTZ '2017-01-01 00:00:00+00'
), rolls AS (
    SELECT population, ncid,
           arg_max_null(record['status_cd'], version_no) FILTER (map_contains(record, 'status_cd')) AS status,
           arg_max_null(record['gender_code'], version_no) FILTER (map_contains(record, 'gender_code')) AS gender,
           arg_max_null(record['sex_code'], version_no) FILTER (map_contains(record, 'sex_code')) AS sex,
           arg_max_null(record['party_cd'], version_no) FILTER (map_contains(record, 'party_cd')) AS party,
           arg_max_null(record['county_id'], version_no) FILTER (map_contains(record, 'county_id')) AS county
    FROM changes
    GROUP BY population, ncid
), voters_passing AS (
    SELECT population, list_position([
        status = 'A' IS TRUE, coalesce(nullif(gender, ''), sex) = 'F' IS TRUE, party = 'UNA' IS TRUE,
        regexp_full_match(county, '\+?0*41') IS TRUE, false
    ], false) AS first_failed
    FROM rolls
)
SELECT step, field,
       (SELECT count(*) FROM voters_passing WHERE first_failed > step AND population = 'then') AS count_then,
       (SELECT count(*) FROM voters_passing WHERE first_failed > step AND population = 'now') AS count_now
FROM (VALUES (0, ''), (1, 'status_cd'), (2, 'gender_code'), (3, 'party_cd'), (4, 'county_id')) AS steps(step, field)
