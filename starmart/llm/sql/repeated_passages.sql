WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(w) - 12)) AS start, unnest([
        array_to_string(w[i:i + 12], ' ') FOR i IN generate_series(1, len(w) - 12)
    ]) AS passage
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(w) AS word, unnest(generate_series(1, len(w))) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
