WITH months AS (
    SELECT area, month_start, count(*) AS listings, count(*) FILTER (is_active) AS active_listings,
           count(DISTINCT host_id) AS hosts,
           count(DISTINCT host_id) FILTER (is_superhost) / nullif(hosts, 0) AS superhost_rate,
           median(CAST(price * 100 AS BIGINT)) FILTER (is_active) / 100 AS median_price,
           coalesce(sum(stays), 0)::BIGINT AS stays,
           coalesce(sum(revenue), 0) AS revenue
    FROM listing_months
    GROUP BY area, month_start
)
SELECT own.*,
       100 * (own.active_listings - earlier.active_listings) / nullif(earlier.active_listings, 0) AS pct_change_active,
       100 * (own.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS pct_change_revenue
FROM months own
LEFT JOIN months earlier ON earlier.area = own.area AND earlier.month_start + INTERVAL 1 MONTH = own.month_start
