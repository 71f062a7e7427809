SELECT 'census_g01' AS source_table, *
FROM census_g01 UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (lga_code_2016))))
UNION ALL
SELECT 'census_g02', *
FROM whole_census_medians UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (lga_code_2016))))
