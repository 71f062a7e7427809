-- The bronze rows with their arrival.
SELECT md5(listing_id || '-' || scraped_date || '-' || host_id) AS transaction_id,
       * EXCLUDE (delivery_date, source_file, line_no),
       TRY_CAST(scraped_date AS DATE) AS updated_at,
       delivery_date, source_file, line_no
FROM first_arrivals
WHERE regexp_full_match(scraped_date, '\d{4}-\d\d-\d\d') AND TRY_CAST(scraped_date AS DATE) >= DATE '0001-01-01'
