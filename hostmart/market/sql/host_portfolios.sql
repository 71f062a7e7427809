SELECT host_id, home_area, count(DISTINCT listing_id) AS listings, count(DISTINCT area) AS areas,
       count(DISTINCT listing_id) FILTER (area = home_area) AS home_listings,
       min(month_start) AS first_month, max(month_start) AS last_month, coalesce(sum(revenue), 0) AS revenue
FROM listing_months LEFT JOIN host_homes USING (host_id)
WHERE host_id IS NOT NULL
GROUP BY ALL
