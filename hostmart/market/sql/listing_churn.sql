SELECT own.area, own.month_start, count(*) AS listings,
       count(*) FILTER (own.month_start = debut) AS new_listings,
       count(earlier.listing_id) AS continued_listings,
       count(*) FILTER (own.month_start > debut AND earlier.listing_id IS NULL) AS returned_listings,
       count(*) FILTER (own.is_active AND NOT earlier.is_active) AS activated,
       count(*) FILTER (earlier.is_active AND NOT own.is_active) AS deactivated,
       CASE WHEN own.month_start < (SELECT max(month_start) FROM listing_months)
            THEN count(*) - count(later.listing_id) END AS leaving_listings
FROM (SELECT *, min(month_start) OVER (PARTITION BY listing_id) AS debut FROM listing_months) own
LEFT JOIN listing_months earlier
  ON earlier.listing_id = own.listing_id AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
LEFT JOIN listing_months later
  ON later.listing_id = own.listing_id AND later.month_start = own.month_start + INTERVAL 1 MONTH
GROUP BY own.area, own.month_start
