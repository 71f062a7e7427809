-- The shared measures, by neighbourhood and by kind of listing.
-- Ratios are rounded in whole cents as (2n + sign(n) * d) // 2d, which takes halves away from zero.
WITH sums AS (
    SELECT grouping(listing_neighbourhood) = 0 AS by_neighbourhood,
           listing_neighbourhood, lga_code, property_type, room_type, accommodates, month_year,
           count(*) AS total_listings,
           count(*) FILTER (active) AS active_listings,
           100.0::DOUBLE * active_listings / total_listings AS active_listing_rate,
           min(active_price) AS min_price,
           max(active_price) AS max_price,
           median(CAST(active_price * 100 AS BIGINT)) / 100 AS median_price,
           count(DISTINCT host_id) AS distinct_hosts,
           sum(stays)::BIGINT AS total_stays,
           sum(revenue_cents)::DECIMAL(36, 0) * 0.01 AS total_estimated_revenue,
           [{n: CAST(sum(active_price) * 100 AS HUGEINT), d: count(active_price)},
            {n: 100 * count(*) FILTER (superhost), d: distinct_hosts},
            {n: CAST(sum(active_rating) * 100 AS HUGEINT), d: count(active_rating)},
            {n: sum(revenue_cents), d: active_listings}] AS fractions
    FROM listing_host_pairs
    GROUP BY GROUPING SETS (
        (listing_neighbourhood, lga_code, month_year),
        (property_type, room_type, accommodates, month_year)
    )
)
SELECT * EXCLUDE (fractions),
       [((2 * f.n + sign(f.n) * f.d) // nullif(2 * f.d, 0))::DECIMAL(36, 0) * 0.01 FOR f IN fractions] AS ratios,
       ratios[1] AS avg_price,
       ratios[2] AS superhost_rate,
       ratios[3] AS avg_review_score,
       ratios[4] AS avg_estimated_revenue_per_active_listing
FROM sums
