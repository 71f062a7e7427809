SELECT row_number() OVER (ORDER BY spelling) AS room_id, lower(spelling) AS room_type
FROM (SELECT DISTINCT room_type AS spelling FROM bronze_listing)
