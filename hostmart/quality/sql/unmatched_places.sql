WITH codes AS (
    SELECT upper(lga_name) AS place FROM lga_codes
), suburbs AS (
    SELECT upper(suburb_name) AS place FROM lga_suburbs
), misses AS (
    SELECT 'listing' AS role, listing_neighbourhood AS name, listing_id, host_id, updated_at
    FROM bronze_listing ANTI JOIN codes ON place = upper(listing_neighbourhood)
    UNION ALL
    SELECT 'host', host_neighbourhood, listing_id, host_id, updated_at
    FROM bronze_listing ANTI JOIN (SELECT * FROM codes UNION SELECT * FROM suburbs) ON place = upper(host_neighbourhood)
)
SELECT role, upper(name) AS place, count(*) AS row_count, count(DISTINCT listing_id) AS listings,
       count(DISTINCT host_id) AS hosts, max(updated_at) AS last_seen
FROM misses
WHERE name <> 'NaN'
GROUP BY ALL
