SELECT listing_id, valid_from, valid_to, transaction_id, host_id, listing_neighbourhood, price, has_availability
FROM listing_history_rebuild
