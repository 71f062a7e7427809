SELECT nullif(corr(revenue, median_age_persons), 'NaN') AS age_revenue_correlation,
       nullif(corr(revenue, median_mortgage_repay_monthly), 'NaN') AS mortgage_revenue_correlation,
       nullif(corr(revenue, median_tot_hhd_inc_weekly), 'NaN') AS hhd_inc_revenue_correlation,
       nullif(corr(revenue, median_rent_weekly), 'NaN') AS rent_revenue_correlation
FROM (SELECT listing_neighbourhood AS lga_name, total_estimated_revenue AS revenue FROM mart_listing_neighbourhood)
JOIN dim_lga USING (lga_name)
