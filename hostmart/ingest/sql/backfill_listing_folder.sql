SELECT * EXCLUDE (delivery_date, line_no, cells, overlong)
FROM (SELECT * FROM delivered_text QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY source_file))
WHERE NOT overlong
QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_date ORDER BY source_file, line_no) = 1
