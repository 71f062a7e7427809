WITH days AS (
    SELECT DISTINCT listing_id::VARCHAR AS listing_id, TRY_CAST(scraped_date AS DATE) AS day
    FROM listing_scrapes
    WHERE listing_id IS NOT NULL AND regexp_full_match(scraped_date, '\d{4}-\d\d-\d\d') AND day >= DATE '0001-01-01'
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY listing_id ORDER BY day) AS gap FROM days
), periods AS (
    SELECT *, count(*) FILTER (gap > 45) OVER (PARTITION BY listing_id ORDER BY day) AS period FROM gaps
)
SELECT listing_id, min(day) AS first_seen, max(day) AS last_seen, count(*) AS sightings
FROM periods
GROUP BY listing_id, period
