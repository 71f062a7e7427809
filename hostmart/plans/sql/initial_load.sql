-- Files are offered in delivery order, so later deliveries cannot affect the first.
SELECT * EXCLUDE (delivery_date, source_file, line_no, cells, overlong)
FROM delivered_text
SEMI JOIN (SELECT * FROM strict_append_files WHERE status = 'loaded') USING (delivery_date, source_file)
WHERE delivery_date = (SELECT min(delivery_date) FROM listing_scrapes)
