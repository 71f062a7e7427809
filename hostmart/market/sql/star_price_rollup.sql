SELECT date AS month_year, (3 - bit_count(grouping(lga_code, room_type, property_type)))::INTEGER AS depth,
       lga_code, room_type, property_type, count(*) AS fact_rows, count(DISTINCT listing_id) AS listings,
       count(DISTINCT host_id) AS hosts, avg(price)::DOUBLE AS avg_price
FROM fact_listing LEFT JOIN dim_room_type USING (room_id) LEFT JOIN dim_property_type USING (property_id)
GROUP BY date, ROLLUP (lga_code, room_type, property_type)
