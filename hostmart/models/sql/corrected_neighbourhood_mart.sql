-- A host counts as a superhost if any of its rows says so. Ratios are rounded as in pair_measures.
WITH scrapes AS (
    SELECT listing_neighbourhood, lga_code, date AS month_year, host_id,
           has_availability = 't' AS active,
           host_id IN (SELECT host_id FROM silver_host WHERE host_is_superhost = 't') AS superhost,
           if(active, price, NULL) AS active_price,
           if(active, review_scores_rating, NULL) AS active_rating,
           if(active, 30 - availability_30::BIGINT, 0) AS stays,
           if(active, stays * CAST(price * 100 AS HUGEINT), 0) AS revenue_cents
    FROM silver_listing
    QUALIFY rank() OVER (PARTITION BY transaction_id, listing_id, host_id ORDER BY lga_code) = 1
), sums AS (
    SELECT listing_neighbourhood, lga_code, month_year,
           count(*) FILTER (active) AS active_now,
           count(*) FILTER (NOT active) AS idle_now,
           min(active_price) AS min_price,
           max(active_price) AS max_price,
           median(CAST(active_price * 100 AS BIGINT)) / 100 AS median_price,
           count(DISTINCT host_id) AS distinct_hosts,
           sum(stays)::BIGINT AS total_stays,
           sum(revenue_cents)::DECIMAL(36, 0) * 0.01 AS total_estimated_revenue,
           [{n: CAST(sum(active_price) * 100 AS HUGEINT), d: count(active_price)},
            {n: 100 * count(DISTINCT host_id) FILTER (superhost), d: distinct_hosts},
            {n: CAST(sum(active_rating) * 100 AS HUGEINT), d: count(active_rating)},
            {n: sum(revenue_cents), d: active_now}] AS fractions
    FROM scrapes
    GROUP BY listing_neighbourhood, lga_code, month_year
), months AS (
    SELECT *,
           [((2 * f.n + sign(f.n) * f.d) // nullif(2 * f.d, 0))::DECIMAL(36, 0) * 0.01 FOR f IN fractions] AS ratios,
           12 * month_year[4:]::INTEGER + month_year[:2]::INTEGER AS month_number
    FROM sums
)
SELECT own.listing_neighbourhood, own.lga_code, own.month_year,
       earlier.active_now AS prev_active_listings,
       own.active_now AS active_listings,
       100.0::DOUBLE * own.active_now / (own.active_now + own.idle_now) AS active_listing_rate,
       own.min_price, own.max_price, own.median_price, own.ratios[1] AS avg_price, own.distinct_hosts,
       own.ratios[2] AS superhost_rate,
       own.ratios[3] AS avg_review_score,
       100 * (own.active_now - earlier.active_now) / nullif(earlier.active_now, 0) AS pct_change_active_listings,
       100 * (own.idle_now - earlier.idle_now) / nullif(earlier.idle_now, 0) AS pct_change_inactive_listings,
       own.total_stays, own.total_estimated_revenue, own.ratios[4] AS avg_estimated_revenue_per_active_listing
FROM months own
LEFT JOIN months earlier
  ON earlier.listing_neighbourhood = own.listing_neighbourhood
 AND earlier.lga_code IS NOT DISTINCT FROM own.lga_code
 AND earlier.month_number = own.month_number - 1
