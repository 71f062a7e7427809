WITH shares AS (
    SELECT area, month_start, host_id, count(*) AS listings, sum(revenue) AS earned,
           earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY area, month_start), 0)::DOUBLE AS revenue_share
    FROM listing_months
    GROUP BY area, month_start, host_id
)
SELECT area, month_start,
       (row_number() OVER (PARTITION BY area, month_start ORDER BY earned DESC, host_id))::INTEGER AS position,
       host_id, listings, earned AS revenue, revenue_share
FROM shares
WHERE host_id IS NOT NULL AND earned > 0
QUALIFY position <= 5
