SELECT host_id::VARCHAR AS host_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM listing_scrapes
WHERE host_id IS NOT NULL
GROUP BY host_id
QUALIFY 200 * estimated_rows >= total_rows
