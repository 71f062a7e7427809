WITH latest AS (
    SELECT DISTINCT ON (host_id) host_id, lower(trim(host_neighbourhood, ' ')) AS neighbourhood
    FROM bronze_listing
    WHERE host_neighbourhood <> 'NaN'
    ORDER BY host_id, updated_at DESC, listing_id
)
SELECT host_id,
       coalesce((SELECT min(lower(trim(lga_name, ' '))) FROM lga_suburbs
                 WHERE lower(trim(suburb_name, ' ')) = neighbourhood), neighbourhood) AS home_area
FROM latest
