-- Quartiles of whole cents are multiples of a quarter, which doubles hold exactly.
WITH priced AS (
    SELECT *, CAST(price * 100 AS BIGINT) AS cents FROM listing_months WHERE is_active AND price IS NOT NULL
), peer_groups AS (
    SELECT area, room_type, month_start, count(*) AS peers,
           quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM priced
    GROUP BY ALL
)
SELECT listing_id, month_start, area, room_type, price, peers, low / 100 AS q1, high / 100 AS q3,
       if(cents > high, 'high', 'low') AS side
FROM priced JOIN peer_groups USING (area, room_type, month_start)
WHERE peers >= 10 AND cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
