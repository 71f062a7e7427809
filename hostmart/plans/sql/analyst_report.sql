SELECT *
FROM (VALUES
    ('top_bottom_areas', (SELECT count(*) FROM top_bottom_areas), 119),
    ('revenue_age_correlation', (SELECT count(*) FROM revenue_age_correlation), 1),
    ('revenue_census_correlations', (SELECT count(*) FROM revenue_census_correlations), 4),
    ('best_listing_mix', (SELECT count(*) FROM best_listing_mix), 5),
    ('host_concentration', (SELECT count(*) FROM host_concentration), 3),
    ('distinct_host_count', (SELECT count(*) FROM distinct_host_count), 1),
    ('mortgage_coverage_top_area', (SELECT count(*) FROM mortgage_coverage_top_area), 5)
) AS answers(question, row_count, column_count)
