WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT DISTINCT NULL, item_id::VARCHAR, text FROM benchmark),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
placed AS (
    SELECT text_id, doc_id, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split),
widths AS (SELECT DISTINCT least(n_words, 13) AS width FROM placed WHERE doc_id IS NULL),
runs AS MATERIALIZED (
    SELECT doc_id, item_id, n_words, place, width, string_agg(word, ' ') OVER (
        PARTITION BY text_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM placed JOIN widths ON width <= n_words
    QUALIFY place + width <= n_words),
hits AS (
    SELECT own.doc_id, item.item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM runs own JOIN runs item USING (phrase)
    WHERE own.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.width = least(item.n_words, 13))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
