-- Every listing row with every row of its host: the pairs that the Spark jobs replace by weights.
SELECT listing_neighbourhood, listing.lga_code, property_type, room_type, accommodates, date AS month_year, host_id,
       has_availability = 't' AS active,
       host_is_superhost = 't' AS superhost,
       if(active, price, NULL) AS active_price,
       if(active, review_scores_rating, NULL) AS active_rating,
       if(active, 30 - availability_30::BIGINT, 0) AS stays,
       if(active, stays * CAST(price * 100 AS HUGEINT), 0) AS revenue_cents
FROM silver_listing listing JOIN silver_host USING (host_id)
