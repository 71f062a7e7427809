SELECT as_of, lower(listing_neighbourhood) AS listing_neighbourhood, count(*) AS listings,
       count(*) FILTER (has_availability = 't') AS active_listings,
       count(*) FILTER (last_day(valid_from) < as_of) AS stale_listings
FROM (SELECT DISTINCT last_day(valid_from) AS as_of FROM listing_history_rebuild)
JOIN listing_history_rebuild ON valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)
WHERE listing_id <> 'NaN'
GROUP BY ALL
