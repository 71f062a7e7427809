WITH steps AS (
    SELECT listing_neighbourhood, month_year,
           active_listings AS active_now,
           total_listings - active_listings AS idle_now,
           lag(active_listings) OVER in_text_order AS active_before,
           lag(total_listings - active_listings) OVER in_text_order AS idle_before
    FROM neighbourhood_kpis
    WINDOW in_text_order AS (PARTITION BY listing_neighbourhood ORDER BY month_year, lga_code NULLS LAST)
)
SELECT listing_neighbourhood, lga_code, month_year, active_before AS prev_active_listings, active_listings,
       active_listing_rate, min_price, max_price, median_price, avg_price, distinct_hosts, superhost_rate,
       avg_review_score,
       coalesce((active_now - active_before) // nullif(active_before, 0), 0) * 100 AS pct_change_active_listings,
       coalesce((idle_now - idle_before) // nullif(idle_before, 0), 0) * 100 AS pct_change_inactive_listings,
       total_stays, total_estimated_revenue, avg_estimated_revenue_per_active_listing
FROM neighbourhood_kpis JOIN steps USING (listing_neighbourhood, month_year)
