WITH links(model, link_column, parent, linked) AS (
    SELECT 'fact_listing', 'listing_id', 'dim_listing', listing_id FROM fact_listing
    UNION ALL SELECT 'fact_listing', 'host_id', 'dim_host', host_id FROM fact_listing
    UNION ALL SELECT 'fact_listing', 'property_id', 'dim_property_type', property_id::VARCHAR FROM fact_listing
    UNION ALL SELECT 'fact_listing', 'room_id', 'dim_room_type', room_id::VARCHAR FROM fact_listing
    UNION ALL SELECT 'fact_listing', 'lga_code', 'dim_lga', lga_code FROM fact_listing
    UNION ALL SELECT 'dim_listing', 'lga_code', 'dim_lga', lga_code FROM dim_listing
    UNION ALL SELECT 'dim_host', 'lga_code', 'dim_lga', lga_code FROM dim_host
    UNION ALL SELECT 'dim_suburb', 'lga_code', 'dim_lga', lga_code FROM dim_suburb
), targets(parent, linked) AS (
    SELECT 'dim_listing', listing_id FROM dim_listing
    UNION ALL SELECT 'dim_host', host_id FROM dim_host
    UNION ALL SELECT 'dim_property_type', property_id::VARCHAR FROM dim_property_type
    UNION ALL SELECT 'dim_room_type', room_id::VARCHAR FROM dim_room_type
    UNION ALL SELECT 'dim_lga', lga_code FROM dim_lga
), followed AS (
    SELECT *, (SELECT count(*) FROM targets WHERE parent = links.parent AND linked = links.linked) AS matches
    FROM links
), declared(model, link_column, parent) AS (
    VALUES ('fact_listing', 'listing_id', 'dim_listing'), ('fact_listing', 'host_id', 'dim_host'),
           ('fact_listing', 'property_id', 'dim_property_type'), ('fact_listing', 'room_id', 'dim_room_type'),
           ('fact_listing', 'lga_code', 'dim_lga'), ('dim_listing', 'lga_code', 'dim_lga'),
           ('dim_host', 'lga_code', 'dim_lga'), ('dim_suburb', 'lga_code', 'dim_lga')
)
SELECT model, link_column, parent, count(matches) AS row_count,
       count(matches) - count(linked) AS null_rows,
       count(linked) FILTER (matches = 0) AS orphan_rows,
       count(*) FILTER (matches = 1) AS matched_rows,
       count(*) FILTER (matches > 1) AS ambiguous_rows,
       count(DISTINCT linked) FILTER (matches = 0) AS orphan_keys,
       coalesce(sum(matches), 0)::DECIMAL(38, 0) AS joined_rows
FROM declared LEFT JOIN followed USING (model, link_column, parent)
GROUP BY model, link_column, parent
