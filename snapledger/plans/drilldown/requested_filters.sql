-- One row per drilldown or sample request and facet that it filters on.
WITH parameters AS (
    SELECT request_id, generate_subscripts(params, 1) AS place, unnest(params, recursive := true)
    FROM web_requests
    WHERE page IN ('drilldown', 'sample')
), filters AS (
    SELECT request_id, name AS field, list(value ORDER BY place) AS texts,
           list(try_cast(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER) ORDER BY place) AS numbers,
           min(place) FILTER (value <> '') AS mention
    FROM parameters
    WHERE name IN ('party_cd', 'county_id', 'race_ethnicity_code', 'status_cd', 'birth_state',
                   'gender_code', 'age', 'res_city_desc', 'zip_code')
    GROUP BY request_id, name
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY mention))::INTEGER AS step,
       field, texts, numbers,
       [nullif(bound, 0) FOR bound IN if(numbers[1] > numbers[2], list_reverse(numbers), numbers)] AS bounds,
       CASE field
           WHEN 'age' THEN len(texts) <> 2 OR list_count(numbers) < len([t FOR t IN texts IF t <> ''])
           WHEN 'county_id' THEN numbers[1] IS NULL
           ELSE false
       END AS malformed
FROM filters
WHERE mention IS NOT NULL
