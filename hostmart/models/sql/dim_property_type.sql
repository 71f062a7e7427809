SELECT row_number() OVER (ORDER BY spelling) AS property_id, lower(spelling) AS property_type
FROM (SELECT DISTINCT property_type AS spelling FROM listing_snapshot)
