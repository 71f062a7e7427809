WITH offers AS (
    SELECT delivery_date, source_file,
           CASE WHEN overlong THEN 'rejected'
                WHEN row_number() OVER arrivals = 1 THEN 'inserted'
                WHEN cells = first_value(cells) OVER arrivals THEN 'repeated'
                ELSE 'conflicting' END AS outcome
    FROM delivered_text
    WINDOW arrivals AS (PARTITION BY listing_id, scraped_date, overlong ORDER BY delivery_date, source_file, line_no)
)
SELECT delivery_date, source_file, count(*) AS rows_read,
       count(*) FILTER (outcome = 'inserted') AS rows_inserted,
       count(*) FILTER (outcome = 'repeated') AS rows_repeated,
       count(*) FILTER (outcome = 'conflicting') AS rows_conflicting,
       count(*) FILTER (outcome = 'rejected') AS rows_rejected
FROM offers
GROUP BY ALL
