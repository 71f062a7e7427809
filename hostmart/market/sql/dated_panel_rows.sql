-- Every bronze row of a known listing in the columns of the monthly panel, with its delivery.
WITH named AS (
    SELECT listing_id, scraped_date, updated_at, delivery_date, nullif(host_id, 'NaN') AS host_id,
           if(listing_neighbourhood = 'NaN', 'unknown', lower(trim(listing_neighbourhood, ' '))) AS area,
           if(property_type = 'NaN', 'unknown', lower(trim(property_type, ' '))) AS property_type,
           if(room_type = 'NaN', 'unknown', lower(trim(room_type, ' '))) AS room_type,
           has_availability = 't' AS is_active,
           host_is_superhost = 't' AS is_superhost
    FROM dated_rows
    WHERE listing_id <> 'NaN'
)
SELECT listing_id, date_trunc('month', updated_at)::DATE AS month_start, updated_at, host_id, area,
       (SELECT min(lga_code) FROM lga_codes WHERE lower(trim(lga_name, ' ')) = area) AS lga_code,
       property_type, room_type, accommodates,
       if(typed.price > 0, typed.price, NULL) AS price,
       number_of_reviews, review_scores_rating, is_active, is_superhost,
       CASE WHEN NOT is_active THEN 0 WHEN availability_30 BETWEEN 0 AND 30 THEN 30 - availability_30 END AS stays,
       (CASE WHEN NOT is_active THEN 0 WHEN typed.price > 0 THEN stays * typed.price END)::DECIMAL(38, 2) AS revenue,
       delivery_date
FROM named JOIN typed_values typed USING (listing_id, scraped_date)
