-- Each voter's latest change of surname.
-- uses: latest_field_news
SELECT ncid, old_value, new_value, changed_at, full_name, age FROM latest_field_news WHERE field = 'last_name'
