SELECT 'lga_codes' AS source_table, lga_code, lga_name, NULL::VARCHAR AS suburb_name FROM lga_codes
UNION ALL
SELECT 'lga_suburbs', NULL, lga_name, suburb_name FROM lga_suburbs
