-- A null number of guests finds no partner in the join, so such kinds show no previous counts.
SELECT property_type, room_type, accommodates, month_year, active_listing_rate, min_price, max_price, median_price,
       avg_price, distinct_hosts, superhost_rate, avg_review_score, prev_active_listings, prev_inactive_listings,
       total_stays, total_estimated_revenue, avg_estimated_revenue_per_active_listing
FROM pair_measures LEFT JOIN property_type_changes USING (property_type, room_type, accommodates, month_year)
WHERE NOT by_neighbourhood
