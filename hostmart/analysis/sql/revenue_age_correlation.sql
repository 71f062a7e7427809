SELECT age_revenue_correlation FROM revenue_census_correlations
