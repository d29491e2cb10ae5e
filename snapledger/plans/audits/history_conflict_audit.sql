-- The columns in which a valid waiting row differs from the first stored fact about the same vote.
-- uses: history_type_rows
WITH incoming AS (
    UNPIVOT (
        SELECT file_id, line_no, COLUMNS(* EXCLUDE (file_id, line_no, problem))::VARCHAR
        FROM history_type_rows
        WHERE problem IS NULL
    ) ON COLUMNS(* EXCLUDE (file_id, line_no, ncid, election_desc)) INTO NAME field VALUE incoming_value
), stored AS (
    UNPIVOT (
        SELECT history_id, COLUMNS(* EXCLUDE (history_id, voter_ncid))::VARCHAR
        FROM voter_history
        QUALIFY history_id = min(history_id) OVER (PARTITION BY ncid, election_desc)
    ) ON COLUMNS(* EXCLUDE (history_id, ncid, election_desc)) INTO NAME field VALUE stored_value
)
SELECT file_id, line_no, field, history_id, stored_value, incoming_value
FROM incoming JOIN stored USING (ncid, election_desc, field)
WHERE stored_value <> incoming_value
