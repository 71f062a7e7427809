SELECT listing_neighbourhood, lga_code, make_date(date[4:]::INTEGER, date[:2]::INTEGER, 1) AS month_start,
       count(*) AS scrapes,
       count(*) FILTER (active) AS active_scrapes,
       min(price) FILTER (active) AS min_price,
       max(price) FILTER (active) AS max_price,
       coalesce(sum(stays) FILTER (active), 0)::BIGINT AS total_stays,
       coalesce(sum(stays * price) FILTER (active), 0) AS total_revenue
FROM (SELECT *, has_availability = 't' AS active, 30 - availability_30::BIGINT AS stays FROM silver_listing)
GROUP BY ALL
