SELECT area, property_type, room_type, accommodates, sum(stays)::BIGINT AS total_stays,
       count(DISTINCT listing_id) AS listings, avg(stays) AS avg_stays,
       rank() OVER (PARTITION BY area ORDER BY sum(stays) DESC) AS stays_rank
FROM listing_months
WHERE is_active AND stays IS NOT NULL
GROUP BY area, property_type, room_type, accommodates
QUALIFY stays_rank <= 3
