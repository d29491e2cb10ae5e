-- For each request and voter who fails any of its filters, the first step that the voter fails.
-- uses: requested_filters, facet_codes
SELECT request_id, ncid, min(step) AS failed_step
FROM requested_filters JOIN facet_codes ON facet = field
WHERE CASE field
    WHEN 'age' THEN (bounds[1] IS NULL OR try_cast(value AS INTEGER) >= bounds[1])
                AND (bounds[2] IS NULL OR try_cast(value AS INTEGER) <= bounds[2])
    WHEN 'county_id' THEN value = numbers[1]::VARCHAR
    WHEN 'race_ethnicity_code' THEN list_contains(texts, value)
    ELSE value = texts[1]
END IS NOT TRUE
GROUP BY request_id, ncid
