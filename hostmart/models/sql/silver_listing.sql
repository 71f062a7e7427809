SELECT transaction_id, listing_id, scraped_date[6:7] || '/' || scraped_date[1:4] AS date, host_id, lga_code,
       lower(listing_neighbourhood) AS listing_neighbourhood,
       lower(property_type) AS property_type,
       lower(room_type) AS room_type,
       typed.accommodates, typed.price, has_availability, typed.availability_30, typed.number_of_reviews,
       if(given.review_scores_rating = 'NaN', 0.00, typed.review_scores_rating) AS review_scores_rating,
       if(given.review_scores_accuracy = 'NaN', 0.00, typed.review_scores_accuracy) AS review_scores_accuracy,
       if(given.review_scores_cleanliness = 'NaN', 0.00, typed.review_scores_cleanliness)
           AS review_scores_cleanliness,
       if(given.review_scores_checkin = 'NaN', 0.00, typed.review_scores_checkin) AS review_scores_checkin,
       if(given.review_scores_communication = 'NaN', 0.00, typed.review_scores_communication)
           AS review_scores_communication,
       if(given.review_scores_value = 'NaN', 0.00, typed.review_scores_communication) AS review_scores_value
FROM bronze_listing given
JOIN typed_values typed USING (listing_id, scraped_date)
LEFT JOIN lga_codes ON upper(lga_name) = upper(listing_neighbourhood)
