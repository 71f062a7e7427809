-- The first row of each key among those that fit, with its arrival.
SELECT * EXCLUDE (cells, overlong)
FROM delivered_text
WHERE NOT overlong
QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY delivery_date, source_file, line_no) = 1
