WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(w), 10) AS width FROM words WHERE doc_id IS NULL AND len(w) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(generate_series(1, len(w) - width + 1)) AS start, unnest([
        array_to_string(w[i:i + width - 1], ' ') FOR i IN generate_series(1, len(w) - width + 1)
    ]) AS passage
    FROM words JOIN widths ON doc_id IS NOT NULL OR width = least(len(w), 10)
), hit_words AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words WHERE doc_id IS NOT NULL)
LEFT JOIN hit_words USING (doc_id)
GROUP BY ALL
