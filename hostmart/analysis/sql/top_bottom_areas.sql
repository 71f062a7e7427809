SELECT dim_lga.*, total_revenue
FROM dim_lga
JOIN (
    SELECT listing_neighbourhood AS lga_name, sum(total_estimated_revenue) AS total_revenue
    FROM mart_listing_neighbourhood
    WHERE month_year >= '04/2020'
    GROUP BY lga_name
    QUALIFY least(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST),
                  rank() OVER (ORDER BY total_revenue NULLS LAST)) <= 3
) USING (lga_name)
WHERE total_revenue IS NOT NULL
