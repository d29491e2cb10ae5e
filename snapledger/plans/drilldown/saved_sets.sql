-- Each saved count with its filter set as a sorted list of name=value.
SELECT voter_count AS saved_count,
       list_sort([name || '=' || json_extract(qs_filters, name) FOR name IN json_keys(qs_filters)]) AS filter_set
FROM saved_counts
