WITH cells AS (
    SELECT listing_id, updated_at,
           unnest(['host_id', 'listing_neighbourhood', 'property_type', 'room_type', 'accommodates', 'price',
                   'has_availability']) AS attribute,
           unnest([host_id, listing_neighbourhood, property_type, room_type, given.accommodates, given.price,
                   has_availability]) AS text,
           unnest([host_id, lower(listing_neighbourhood), lower(property_type), lower(room_type),
                   typed.accommodates::VARCHAR, typed.price::VARCHAR, has_availability]) AS cleaned
    FROM bronze_listing given JOIN typed_values typed USING (listing_id, scraped_date)
    WHERE listing_id <> 'NaN'
)
SELECT later.listing_id, later.updated_at AS changed_on, later.attribute, earlier.updated_at AS previous_on,
       earlier.text AS old_value, later.text AS new_value
FROM cells later
ASOF JOIN cells earlier
  ON earlier.listing_id = later.listing_id AND earlier.attribute = later.attribute
 AND later.updated_at > earlier.updated_at
WHERE later.cleaned IS DISTINCT FROM earlier.cleaned
