-- One row per line of each stored range.
SELECT range_id, line_no, filename, if(line_no = first_line_no, example_line, '') AS line, message, is_warning
FROM (SELECT *, unnest(generate_series(first_line_no, last_line_no)) AS line_no FROM bad_line_ranges)
