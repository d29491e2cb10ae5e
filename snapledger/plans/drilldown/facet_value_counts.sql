-- The number of voters with each code of each facet, listed or not.
-- uses: facet_codes
SELECT facet, code, label, count(ncid) AS voter_count
FROM facet_codes FULL JOIN code_labels USING (facet, code)
GROUP BY ALL
