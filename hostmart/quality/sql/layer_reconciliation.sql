WITH months AS (
    SELECT date_trunc('month', updated_at)::DATE AS month_start, strftime(updated_at, '%m/%Y') AS label,
           count(DISTINCT listing_id) AS listings, count(*) AS bronze_rows
    FROM bronze_listing
    GROUP BY ALL
)
SELECT month_start, listings, bronze_rows,
       (SELECT count(*) FROM listing_snapshot WHERE strftime(updated_at, '%m/%Y') = label) AS snapshot_rows,
       (SELECT count(*) FROM silver_listing WHERE date = label) AS silver_rows,
       (SELECT count(*) FROM host_places WHERE strftime(updated_at, '%m/%Y') = label) AS host_rows,
       (SELECT count(*) FROM fact_listing WHERE date = label) AS fact_rows,
       (SELECT sum(total_listings)::BIGINT FROM neighbourhood_kpis WHERE month_year = label) AS weighted_rows
FROM months
