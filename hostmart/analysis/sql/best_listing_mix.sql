SELECT listing_neighbourhood, property_type, room_type, accommodates,
       sum(if(has_availability = 't', 30 - availability_30::BIGINT, 0))::BIGINT AS total_stays
FROM silver_listing
WHERE listing_neighbourhood IN (
    SELECT listing_neighbourhood
    FROM mart_listing_neighbourhood
    GROUP BY listing_neighbourhood
    ORDER BY CAST(sum(total_estimated_revenue) * 100 AS HUGEINT) / nullif(sum(active_listings), 0) DESC NULLS FIRST,
             listing_neighbourhood
    LIMIT 5
)
GROUP BY ALL
