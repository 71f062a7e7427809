-- The census medians as the raw table stores them.
SELECT lga_code_2016, TRY_CAST(round(COLUMNS(* EXCLUDE (lga_code_2016))) AS INTEGER) FROM census_g02
