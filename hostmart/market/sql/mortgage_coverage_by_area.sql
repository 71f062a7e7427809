WITH hosts AS (
    SELECT last(lga_code ORDER BY month_start) AS lga_code, coalesce(sum(revenue), 0) AS revenue
    FROM last_twelve_months
    WHERE host_id IS NOT NULL
    GROUP BY host_id
    HAVING count(DISTINCT listing_id) = 1
), mortgages AS (
    SELECT lga_code_2016, 12 * median_mortgage_repay_monthly::BIGINT AS annual_mortgage
    FROM census_g02
    WHERE median_mortgage_repay_monthly > 0
)
SELECT lga_code, count(*) AS single_listing_hosts, annual_mortgage,
       sum((revenue >= annual_mortgage)::INTEGER)::BIGINT AS covering_hosts,
       100 * covering_hosts / single_listing_hosts AS pct_covering
FROM hosts LEFT JOIN mortgages ON lga_code_2016 = 'LGA' || lga_code
WHERE lga_code IS NOT NULL
GROUP BY lga_code, annual_mortgage
