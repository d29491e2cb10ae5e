-- The last piece of news on each field of each voter.
-- uses: field_news
SELECT * FROM field_news QUALIFY version_no = max(version_no) OVER (PARTITION BY ncid, field)
