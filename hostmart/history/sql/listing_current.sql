SELECT * EXCLUDE (valid_from, valid_to) FROM listing_snapshot WHERE valid_to IS NULL
