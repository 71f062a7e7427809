SELECT *
FROM (VALUES
    ('bronze_listing', 'bronze', 'table', (SELECT count(*) FROM bronze_listing)),
    ('bronze_suburb', 'bronze', 'table', (SELECT count(*) FROM bronze_suburb)),
    ('bronze_lga_codes', 'bronze', 'table', (SELECT count(*) FROM lga_codes)),
    ('bronze_census_g01', 'bronze', 'table', (SELECT count(*) FROM census_g01)),
    ('bronze_census_g02', 'bronze', 'table', (SELECT count(*) FROM census_g02)),
    ('listing_snapshot', 'silver', 'table', (SELECT count(*) FROM listing_snapshot)),
    ('silver_listing', 'silver', 'table', (SELECT count(*) FROM silver_listing)),
    ('silver_host', 'silver', 'table', (SELECT count(*) FROM silver_host)),
    ('dim_listing', 'gold', 'table', (SELECT count(*) FROM dim_listing)),
    ('dim_host', 'gold', 'table', (SELECT count(*) FROM dim_host)),
    ('dim_lga', 'gold', 'table', (SELECT count(*) FROM dim_lga)),
    ('dim_property_type', 'gold', 'table', (SELECT count(*) FROM dim_property_type)),
    ('dim_room_type', 'gold', 'table', (SELECT count(*) FROM dim_room_type)),
    ('dim_suburb', 'gold', 'table', (SELECT count(*) FROM dim_suburb)),
    ('fact_listing', 'gold', 'table', (SELECT count(*) FROM fact_listing)),
    ('mart_listing_neighbourhood', 'gold', 'view', (SELECT count(*) FROM mart_listing_neighbourhood)),
    ('mart_property_type', 'gold', 'view', (SELECT count(*) FROM mart_property_type)),
    ('mart_host_neighbourhood', 'gold', 'view', (SELECT count(*) FROM mart_host_neighbourhood))
) AS relations(relation, layer, kind, row_count)
