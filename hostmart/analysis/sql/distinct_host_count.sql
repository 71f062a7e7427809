SELECT count(*) AS host_count FROM (SELECT DISTINCT host_id FROM bronze_listing)
