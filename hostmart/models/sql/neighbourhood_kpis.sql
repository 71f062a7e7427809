SELECT listing_neighbourhood, lga_code, month_year, total_listings, active_listings, active_listing_rate,
       min_price, max_price, median_price, avg_price, distinct_hosts, superhost_rate, avg_review_score,
       total_stays, total_estimated_revenue, avg_estimated_revenue_per_active_listing
FROM pair_measures
WHERE by_neighbourhood
