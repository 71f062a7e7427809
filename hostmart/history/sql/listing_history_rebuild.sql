SELECT *, updated_at AS valid_from,
       (SELECT min(later.updated_at) FROM bronze_listing later
        WHERE later.listing_id = own.listing_id AND later.updated_at > own.updated_at) AS valid_to
FROM bronze_listing own
