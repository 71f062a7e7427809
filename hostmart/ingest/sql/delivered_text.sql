-- Every delivered row as text. cells holds its 22 listing values.
WITH as_text AS (
    SELECT coalesce(nullif(CAST(COLUMNS(* EXCLUDE (delivery_date, source_file, line_no)) AS VARCHAR), ''), 'NaN'),
           delivery_date, source_file, line_no
    FROM listing_scrapes
)
SELECT *,
       [*COLUMNS(* EXCLUDE (delivery_date, source_file, line_no))] AS cells,
       list_max([length(cell) FOR cell IN cells]) > 255 AS overlong
FROM as_text
