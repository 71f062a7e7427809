WITH stored AS (
    SELECT listing_id, month_start, max(updated_at) AS previous_updated_at
    FROM dated_panel_rows
    WHERE delivery_date < (SELECT max(delivery_date) FROM listing_scrapes)
    GROUP BY ALL
)
SELECT listing_months.*, if(previous_updated_at IS NULL, 'insert', 'update') AS action, previous_updated_at
FROM listing_months LEFT JOIN stored USING (listing_id, month_start)
WHERE updated_at IS DISTINCT FROM previous_updated_at
