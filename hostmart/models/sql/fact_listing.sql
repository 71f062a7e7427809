SELECT DISTINCT listing_id, date, host_id, accommodates, price, lga_code, property_id, room_id
FROM silver_listing
LEFT JOIN dim_property_type USING (property_type)
LEFT JOIN dim_room_type USING (room_type)
