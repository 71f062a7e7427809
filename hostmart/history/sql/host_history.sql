WITH days AS (
    SELECT DISTINCT ON (host_id, updated_at) host_id, updated_at, host_name, host_is_superhost, host_neighbourhood
    FROM bronze_listing
    WHERE host_id <> 'NaN'
    ORDER BY host_id, updated_at, listing_id
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY host_id ORDER BY updated_at)
           - row_number() OVER (PARTITION BY host_id, host_name, host_is_superhost, host_neighbourhood
                                ORDER BY updated_at) AS island
    FROM days
)
SELECT host_id, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER (PARTITION BY host_id ORDER BY min(updated_at)) AS valid_to,
       max(updated_at) AS last_seen, count(*) AS days_seen, host_name, host_is_superhost, host_neighbourhood
FROM islands
GROUP BY host_id, host_name, host_is_superhost, host_neighbourhood, island
