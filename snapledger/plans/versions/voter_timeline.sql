-- Each voter's real changes of five fields and their votes, in one order.
-- uses: logged_fields
WITH edits AS (
    SELECT ncid, (snapshot_dt AT TIME ZONE 'UTC')::DATE AS day, version_no, field AS subject,
           lag(nullif(value, '')) OVER (PARTITION BY ncid, field ORDER BY version_no) AS old_value,
           nullif(value, '') AS new_value
    FROM logged_fields
    WHERE field IN ('last_name', 'party_cd', 'status_cd', 'county_id', 'zip_code')
), events AS (
    SELECT *, CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS event
    FROM edits WHERE old_value IS DISTINCT FROM new_value
    UNION ALL
    SELECT ncid, election_lbl, NULL, election_desc, NULL, nullif(voting_method, ''), 'voted'
    FROM voter_history QUALIFY history_id = min(history_id) OVER (PARTITION BY ncid, election_desc)
)
SELECT ncid, row_number() OVER earlier AS seq, day, event, subject, old_value, new_value,
       (day - max(if(event = 'voted', day, NULL)) OVER earlier)::INTEGER AS days_since_vote
FROM events
WINDOW earlier AS (
    PARTITION BY ncid ORDER BY day, version_no NULLS LAST, subject ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
