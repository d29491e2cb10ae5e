-- Each voter's latest change of status.
-- uses: latest_field_news
SELECT ncid, change_id, old_value, new_value, changed_at FROM latest_field_news WHERE field = 'status_cd'
