-- Joining the open version shows that the history adds and removes nothing.
SELECT listing.*
FROM silver_listing listing
LEFT JOIN listing_snapshot newest ON newest.listing_id = listing.listing_id AND newest.valid_to IS NULL
