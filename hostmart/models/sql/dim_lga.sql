SELECT lga_code_2016[-5:] AS lga_code, lower(lga_name) AS lga_name,
       census_g01.* EXCLUDE (lga_code_2016),
       median_age_persons, median_mortgage_repay_monthly, median_tot_prsnl_inc_weekly, median_rent_weekly,
       median_tot_fam_inc_weekly, average_num_psns_per_bedroom, median_tot_hhd_inc_weekly, average_household_size
FROM census_g01
LEFT JOIN whole_census_medians USING (lga_code_2016)
LEFT JOIN lga_codes ON lga_codes.lga_code = lga_code_2016[-5:]
