"""DuckDB reference implementations of three corpus queries, written for readability rather than scale."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM items WHERE size > 0),
grams AS (
    SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc, item, unnest(range(place, place + size)) AS word FROM grams JOIN windows USING (size, gram)),
totals AS (
    SELECT doc, count(DISTINCT word) AS hit, count(DISTINCT item) AS n_ids,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(n_ids, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, text, {_WORDS_SQL} AS words FROM documents),
docs AS MATERIALIZED (
    SELECT doc, doc_id,
           CASE WHEN len(words) = 0 THEN ['#' || coalesce(text, '')]
                ELSE list_distinct(
                    [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
           END AS shingles
    FROM worded),
members AS (SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reach(doc, other) AS (
    SELECT doc, other FROM links UNION SELECT reach.doc, links.other FROM reach JOIN links ON reach.other = links.doc),
classes AS (
    SELECT reach.doc, min(doc_id) AS class_id, count(*) AS class_size
    FROM reach JOIN docs ON reach.other = docs.doc GROUP BY reach.doc)
SELECT doc_id, class_id, class_size, n_links
FROM docs JOIN classes USING (doc) JOIN (SELECT doc, count(*) - 1 AS n_links FROM links GROUP BY doc) USING (doc)
"""
