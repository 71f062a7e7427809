WITH repeated AS (
    SELECT upper(suburb_name) AS name, count(*) AS map_rows, count(DISTINCT upper(lga_name)) AS lga_count
    FROM lga_suburbs
    WHERE suburb_name IS NOT NULL
    GROUP BY name
    HAVING map_rows > 1
)
SELECT name AS suburb_name, map_rows, lga_count, count(host_id) AS affected_rows,
       count(DISTINCT host_id) AS affected_hosts, affected_rows * (map_rows - 1) AS extra_rows
FROM repeated LEFT JOIN bronze_listing ON upper(host_neighbourhood) = name
GROUP BY name, map_rows, lga_count
