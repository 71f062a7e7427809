SELECT lpad(CAST(row_number() OVER by_name AS VARCHAR), 5, '1') AS suburb_id, suburb_name, lga_name
FROM lga_suburbs
WINDOW by_name AS (ORDER BY suburb_name NULLS LAST, lga_name NULLS LAST)
