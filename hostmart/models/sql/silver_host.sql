SELECT host_id,
       if(host_name = 'NaN', 'unknown', host_name) AS host_name,
       if(given.host_since = 'NaN', '01/01/2000', strftime(typed.host_since, '%d/%m/%Y')) AS host_since,
       if(host_is_superhost = 'NaN', 'f', host_is_superhost) AS host_is_superhost,
       lga_code,
       if(place = 'NaN', 'unknown', lower(place)) AS host_neighbourhood
FROM host_places given JOIN typed_values typed USING (listing_id, scraped_date)
