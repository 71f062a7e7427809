SELECT suburb_id, lga_code, lower(suburb.lga_name) AS lga_name, lower(suburb_name) AS suburb_name
FROM bronze_suburb suburb LEFT JOIN lga_codes ON upper(lga_codes.lga_name) = upper(suburb.lga_name)
