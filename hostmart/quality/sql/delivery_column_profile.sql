SELECT delivery_date, column_name, count(*) AS row_count,
       count(*) FILTER (cell = 'NaN') AS missing_count,
       count(DISTINCT nullif(cell, 'NaN')) AS distinct_count,
       max(length(nullif(cell, 'NaN')))::INTEGER AS max_length
FROM (SELECT * EXCLUDE (source_file, line_no, cells, overlong) FROM delivered_text)
UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (delivery_date))))
GROUP BY ALL
