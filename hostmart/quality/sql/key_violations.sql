SELECT listing_id, scraped_date,
       if('NaN' IN (listing_id, scraped_date), 'missing_key', 'repeated_key') AS problem,
       count(*) AS row_count,
       count(DISTINCT cells) AS variant_count,
       count(DISTINCT (delivery_date, source_file)) AS file_count,
       min(delivery_date) AS first_delivery,
       max(delivery_date) AS last_delivery
FROM delivered_text
GROUP BY listing_id, scraped_date
HAVING row_count > 1 OR problem = 'missing_key'
