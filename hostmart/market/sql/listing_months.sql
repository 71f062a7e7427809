SELECT * EXCLUDE (delivery_date)
FROM dated_panel_rows
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY listing_id, month_start)
