-- The cities of valid waiting records that the code list lacks.
-- uses: valid_records
SELECT coalesce(record['res_city_desc'], '') AS city, count(*) AS record_count, count(DISTINCT ncid) AS voter_count,
       first(file_id ORDER BY created, file_id, line_no) AS first_file_id,
       first(line_no ORDER BY created, file_id, line_no) AS first_line_no
FROM valid_records
WHERE city NOT IN (SELECT code FROM code_labels WHERE facet = 'res_city_desc')
GROUP BY city
