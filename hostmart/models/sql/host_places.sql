-- Each bronze row once per place and code that its host's suburb leads to.
SELECT placed.*, lga_code
FROM (
    SELECT bronze_listing.*, if(suburb_name IS NULL, host_neighbourhood, lga_name) AS place
    FROM bronze_listing LEFT JOIN lga_suburbs ON upper(suburb_name) = upper(host_neighbourhood)
) placed
LEFT JOIN lga_codes ON upper(lga_name) = upper(place)
