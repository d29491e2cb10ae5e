-- The records of a table of files `chosen` that the stored ledger accepts, beside what each is compared with.
-- uses: valid_records, high_water_marks, replay_current
WITH unseen AS (
    SELECT r.*
    FROM valid_records r JOIN chosen USING (file_id) JOIN high_water_marks USING (file_id)
    WHERE line_no > mark AND NOT EXISTS (FROM voter_changes c WHERE c.ncid = r.ncid AND c.md5_hash = r.md5_hash)
    QUALIFY row_number() OVER (PARTITION BY ncid, md5_hash ORDER BY created, file_id, line_no) = 1
), replayed AS (
    SELECT ncid, map_from_entries(list((field, value))) AS replay FROM replay_current GROUP BY ncid
), baselines AS (
    SELECT ncid, coalesce(from_json(data, '"MAP(VARCHAR, VARCHAR)"'), replay, MAP {}) AS baseline
    FROM voters LEFT JOIN replayed USING (ncid)
)
SELECT unseen.*, coalesce(lag(record) OVER (PARTITION BY ncid ORDER BY created, file_id, line_no), baseline) AS earlier
FROM unseen LEFT JOIN baselines USING (ncid)
