-- Offers the files one at a time, carrying the list of those loaded so far.
WITH RECURSIVE files AS (
    SELECT delivery_date, source_file, count(*) AS row_count,
           CASE WHEN bool_or(overlong) THEN 'too_long'
                WHEN count(*) > count(DISTINCT (listing_id, scraped_date)) THEN 'repeated_key' END AS defect,
           row_number() OVER (ORDER BY delivery_date, source_file) AS turn
    FROM delivered_text
    GROUP BY delivery_date, source_file
), held AS (
    SELECT DISTINCT turn, listing_id, scraped_date FROM delivered_text JOIN files USING (delivery_date, source_file)
), rivals AS (
    SELECT own.turn, list(DISTINCT other.turn) AS turns
    FROM held own JOIN held other USING (listing_id, scraped_date)
    GROUP BY own.turn
), offers(turn, loaded) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT files.turn, if(defect IS NULL AND NOT list_has_any(loaded, turns), list_append(loaded, files.turn), loaded)
    FROM offers JOIN files ON files.turn = offers.turn + 1 JOIN rivals ON rivals.turn = files.turn
)
SELECT delivery_date, source_file,
       coalesce(defect, if(list_contains(loaded, turn), 'loaded', 'key_exists')) AS status,
       row_count,
       if(status = 'loaded', row_count, 0) AS rows_loaded
FROM files JOIN offers USING (turn)
