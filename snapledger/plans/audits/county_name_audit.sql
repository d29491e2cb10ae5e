-- Each county's most frequent name in the records beside its listed name.
-- uses: facet_refresh
WITH spellings AS (
    SELECT county_id, data ->> 'county_desc' AS name, count(*) AS uses
    FROM facet_refresh JOIN voters USING (voter_id)
    WHERE county_id IS NOT NULL AND name <> ''
    GROUP BY ALL
), counties AS (
    SELECT county_id, sum(uses)::BIGINT AS voter_count, first(name ORDER BY uses DESC, name) AS data_name
    FROM spellings
    GROUP BY county_id
)
SELECT counties.*, label AS listed_label,
       CASE WHEN label IS NULL THEN 'unlisted' WHEN upper(label) = upper(data_name) THEN 'agrees' ELSE 'differs' END
           AS verdict
FROM counties LEFT JOIN code_labels ON facet = 'county_id' AND code = county_id::VARCHAR
