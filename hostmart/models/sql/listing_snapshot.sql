SELECT * EXCLUDE (delivery_date, source_file, line_no),
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY listing_id ORDER BY updated_at) AS valid_to
FROM dated_rows offered
WHERE NOT EXISTS (
    SELECT 1 FROM dated_rows known
    WHERE known.listing_id = offered.listing_id
      AND known.delivery_date < offered.delivery_date
      AND known.updated_at >= offered.updated_at
)
