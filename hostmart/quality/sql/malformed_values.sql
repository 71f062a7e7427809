WITH texts AS (
    SELECT *
    FROM (SELECT listing_id AS listing, scraped_date AS day, * FROM load_listings)
    UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (listing, day))))
), failures AS (
    SELECT *
    FROM (
        SELECT listing_id AS listing, scraped_date AS day, COLUMNS(* EXCLUDE (listing_id, scraped_date)) IS NULL
        FROM typed_values
    ) UNPIVOT (failed FOR column_name IN (COLUMNS(* EXCLUDE (listing, day))))
)
SELECT listing AS listing_id, day AS scraped_date, column_name, raw_value
FROM texts JOIN failures USING (listing, day, column_name)
WHERE failed AND raw_value <> 'NaN'
UNION ALL
SELECT listing_id, scraped_date, 'scraped_date', scraped_date
FROM load_listings ANTI JOIN bronze_listing USING (listing_id, scraped_date)
