SELECT property_type, room_type, accommodates, month_year, active_listings,
       total_listings - active_listings AS inactive_listings,
       lag(active_listings) OVER in_text_order AS prev_active_listings,
       lag(total_listings - active_listings) OVER in_text_order AS prev_inactive_listings,
       (active_listings - prev_active_listings) // nullif(prev_active_listings, 0) * 100
           AS pct_change_active_listings,
       (inactive_listings - prev_inactive_listings) // nullif(prev_inactive_listings, 0) * 100
           AS pct_change_inactive_listings
FROM pair_measures
WHERE NOT by_neighbourhood
WINDOW in_text_order AS (PARTITION BY property_type, room_type, accommodates ORDER BY month_year)
