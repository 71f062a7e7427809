WITH areas AS (
    SELECT lga_code, 'LGA' || lga_code AS lga_code_2016, count(DISTINCT listing_id) AS listings,
           CAST(sum(revenue) FILTER (is_active) * 100 AS HUGEINT) / (100 * count(revenue) FILTER (is_active))
               AS revenue_per_active
    FROM last_twelve_months
    WHERE lga_code IS NOT NULL
    GROUP BY lga_code
)
SELECT lga_code, listings, revenue_per_active,
       CASE WHEN revenue_per_active IS NOT NULL THEN rank() OVER (ORDER BY revenue_per_active DESC NULLS LAST) END
           AS revenue_rank,
       1000 * listings / nullif(tot_p_p, 0) AS listings_per_1000,
       (age_20_24_yr_p::BIGINT + age_25_34_yr_p) / nullif(tot_p_p, 0) AS share_20_34,
       (age_65_74_yr_p::BIGINT + age_75_84_yr_p + age_85ov_p) / nullif(tot_p_p, 0) AS share_65_plus,
       median_age_persons, average_household_size
FROM areas LEFT JOIN census_g01 USING (lga_code_2016) LEFT JOIN census_g02 USING (lga_code_2016)
