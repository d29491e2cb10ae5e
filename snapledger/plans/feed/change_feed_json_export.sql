-- Each voter's latest change of county, with its time in ISO form.
-- uses: latest_field_news
SELECT ncid, new_value, old_value,
       replace(strftime(changed_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS when_text,
       full_name, age
FROM latest_field_news
WHERE field = 'county_desc'
