-- The numbers and the host date of every raw row; null where the text has another form.
SELECT listing_id, scraped_date,
       TRY_CAST(regexp_extract(COLUMNS('^(accommodates|availability_30|number_of_reviews)$'),
                               '^ *([+-]?\d+) *$', 1) AS INTEGER),
       TRY_CAST(regexp_extract(COLUMNS('^(price|review_scores_.*)$'),
                               '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2)),
       CASE WHEN regexp_full_match(host_since, '\d\d?/\d\d?/\d{4}') AND host_since NOT LIKE '%/0000'
            THEN try_strptime(host_since, '%d/%m/%Y') END AS host_since
FROM first_arrivals
