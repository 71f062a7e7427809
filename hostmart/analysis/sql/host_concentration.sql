SELECT if(codes = 1, 'Concentrated in one LGA', 'Distributed across multiple LGAs') AS lga_concentration,
       count(*) AS host_count,
       ((200 * sum(listings) + count(*)) // (2 * count(*)))::DECIMAL(36, 0) * 0.01 AS avg_listings_per_host
FROM (
    SELECT count(DISTINCT (lga_code, listing_id)) AS listings, count(DISTINCT lga_code) AS codes
    FROM silver_listing
    GROUP BY host_id
)
WHERE listings > 1
GROUP BY lga_concentration
