WITH seen_once AS (
    SELECT listing_neighbourhood, lga_code, (30 - availability_30::BIGINT) * price AS earned
    FROM silver_listing
    WHERE date >= '04/2020'
    QUALIFY count(*) OVER (PARTITION BY host_id, listing_id, listing_neighbourhood, lga_code) = 1
), areas AS (
    SELECT listing_neighbourhood, lga_code, count(*) AS seen,
           count(*) FILTER (earned >= 12 * median_mortgage_repay_monthly::BIGINT) AS covering
    FROM seen_once LEFT JOIN dim_lga USING (lga_code)
    GROUP BY ALL
)
SELECT listing_neighbourhood, lga_code, seen AS total_single_listing_hosts, covering AS hosts_covering_mortgage,
       ((20000 * covering + seen) // (2 * seen))::DECIMAL(36, 0) * 0.01 AS pct_hosts_covering_mortgage
FROM areas
ORDER BY pct_hosts_covering_mortgage DESC, listing_neighbourhood, lga_code NULLS LAST
LIMIT 1
