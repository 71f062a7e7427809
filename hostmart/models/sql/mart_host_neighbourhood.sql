SELECT host_neighbourhood, month_year, hosts AS num_distinct_hosts,
       cents::DECIMAL(36, 0) * 0.01 AS total_estimated_revenue,
       ((2 * cents + sign(cents) * hosts) // (2 * hosts))::DECIMAL(36, 0) * 0.01 AS estimated_revenue_per_host
FROM (
    SELECT host_neighbourhood, date AS month_year, count(DISTINCT host_id) AS hosts,
           CAST(sum(price) * 100 AS HUGEINT) AS cents
    FROM silver_host JOIN fact_listing USING (host_id)
    GROUP BY ALL
)
