-- Each member that a step of a requested drilldown adds to its filter set, as name=value.
-- uses: requested_filters
SELECT request_id, step, field || '=' || to_json(texts[1]) AS member
FROM requested_filters WHERE field NOT IN ('age', 'race_ethnicity_code')
UNION ALL
SELECT request_id, step, field || '__in=' || to_json(texts) FROM requested_filters WHERE field = 'race_ethnicity_code'
UNION ALL
SELECT request_id, step, 'age__gte=' || bounds[1] FROM requested_filters WHERE field = 'age' AND bounds[1] <> 0
UNION ALL
SELECT request_id, step, 'age__lte=' || bounds[2] FROM requested_filters WHERE field = 'age' AND bounds[2] <> 0
