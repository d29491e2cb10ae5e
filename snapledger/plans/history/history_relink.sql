-- Each stored fact with its link to the voter of the same id.
SELECT history_id, h.ncid, v.ncid AS voter_ncid, voter_id,
       CASE WHEN voter_id IS NULL THEN 'orphan'
            WHEN h.voter_ncid IS DISTINCT FROM h.ncid THEN 'relinked' ELSE 'linked' END AS link_state
FROM voter_history h LEFT JOIN voters v ON v.ncid = h.ncid
