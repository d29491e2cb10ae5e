-- The six-filter drilldown with each step in words and its share of all voters.
-- uses: drilldown_funnel
WITH wordings AS (
    SELECT [
        'all voters',
        'status is ' || coalesce(labels['status_cd A'], 'A'),
        'age is from 18 to 64',
        'race or ethnicity is ' || array_to_string(
            [coalesce(labels['race_ethnicity_code ' || code], code) FOR code IN ['B', 'H', 'W']], ' or '
        ),
        'gender is ' || coalesce(labels['gender_code F'], 'F'),
        'party is ' || coalesce(labels['party_cd DEM'], 'DEM'),
        'county is ' || coalesce(labels['county_id 41'], '41')
    ]
    FROM (SELECT map_from_entries(list((facet || ' ' || code, label))) AS labels FROM code_labels)
)
SELECT step, field, list_extract((FROM wordings), step + 1) AS description, voter_count,
       voter_count / nullif((SELECT count(*) FROM voters), 0) AS share
FROM drilldown_funnel
