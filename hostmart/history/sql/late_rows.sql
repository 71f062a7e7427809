SELECT own.listing_id, own.updated_at, own.delivery_date, own.source_file,
       max(known.updated_at) AS newest_known,
       (newest_known - own.updated_at)::INTEGER AS days_behind
FROM dated_rows own
JOIN dated_rows known ON known.listing_id = own.listing_id AND known.delivery_date < own.delivery_date
GROUP BY own.listing_id, own.updated_at, own.delivery_date, own.source_file
HAVING newest_known > own.updated_at
