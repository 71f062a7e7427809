WITH declared(model, key_column) AS (
    VALUES ('bronze_listing', 'transaction_id'), ('silver_listing', 'transaction_id'),
           ('bronze_suburb', 'suburb_id'), ('dim_suburb', 'suburb_id'),
           ('silver_host', 'host_id'), ('dim_host', 'host_id'),
           ('dim_listing', 'listing_id'), ('fact_listing', 'listing_id'),
           ('dim_lga', 'lga_code'), ('dim_property_type', 'property_id'), ('dim_room_type', 'room_id')
), key_values(model, value) AS (
    SELECT 'bronze_listing', transaction_id FROM bronze_listing
    UNION ALL SELECT 'silver_listing', transaction_id FROM silver_listing
    UNION ALL SELECT 'bronze_suburb', suburb_id FROM bronze_suburb
    UNION ALL SELECT 'dim_suburb', suburb_id FROM dim_suburb
    UNION ALL SELECT 'silver_host', host_id FROM silver_host
    UNION ALL SELECT 'dim_host', host_id FROM dim_host
    UNION ALL SELECT 'dim_listing', listing_id FROM dim_listing
    UNION ALL SELECT 'fact_listing', listing_id FROM fact_listing
    UNION ALL SELECT 'dim_lga', lga_code FROM dim_lga
    UNION ALL SELECT 'dim_property_type', property_id::VARCHAR FROM dim_property_type
    UNION ALL SELECT 'dim_room_type', room_id::VARCHAR FROM dim_room_type
)
SELECT model, key_column,
       coalesce(sum(uses), 0)::BIGINT AS row_count,
       count(uses) AS distinct_keys,
       count(*) FILTER (uses > 1) AS repeated_keys,
       coalesce(max(uses), 0) AS max_rows_per_key
FROM declared LEFT JOIN (SELECT model, count(*) AS uses FROM key_values GROUP BY model, value) USING (model)
GROUP BY ALL
