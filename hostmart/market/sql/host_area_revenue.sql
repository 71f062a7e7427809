SELECT home_area, month_start, count(DISTINCT host_id) AS hosts, count(*) AS listings,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(revenue) FILTER (area = home_area), 0) AS local_revenue,
       coalesce(sum(revenue), 0)::DOUBLE / hosts AS revenue_per_host
FROM listing_months LEFT JOIN host_homes USING (host_id)
WHERE host_id IS NOT NULL
GROUP BY home_area, month_start
