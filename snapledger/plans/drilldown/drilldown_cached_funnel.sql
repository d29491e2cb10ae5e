-- The voters left after each of six filters, from the saved counts where they have the filter set so far.
-- uses: drilldown_funnel, saved_sets
WITH members(step, member) AS (
    VALUES (1, 'status_cd="A"'), (2, 'age__gte=18'), (2, 'age__lte=64'), (3, 'race_ethnicity_code__in=["B","H","W"]'),
           (4, 'gender_code="F"'), (5, 'party_cd="DEM"'), (6, 'county_id="41"')
), asked AS (
    SELECT *, coalesce((SELECT list(member ORDER BY member) FROM members m WHERE m.step <= f.step), []) AS filter_set
    FROM drilldown_funnel f
)
SELECT step, field, if(saved_count IS NULL, 'computed', 'saved') AS origin,
       coalesce(saved_count, voter_count) AS voter_count
FROM asked LEFT JOIN saved_sets USING (filter_set)
