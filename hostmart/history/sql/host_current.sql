SELECT DISTINCT ON (host_id) host_id, updated_at, listing_id, host_name, host_since, host_is_superhost,
       host_neighbourhood
FROM listing_snapshot
ORDER BY host_id, updated_at DESC, listing_id
