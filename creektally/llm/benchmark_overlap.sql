WITH worded AS (
    SELECT
        doc_id, item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
placed AS (
    SELECT *, unnest(generate_series(1, len(words))) AS place FROM worded
),
item_windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place:place + size - 1] AS run
    FROM placed
    WHERE item_id IS NOT NULL AND place + size - 1 <= len(words)
),
document_windows AS (
    SELECT doc_id, place, words[place:place + unnest(sizes) - 1] AS run
    FROM (SELECT *, (SELECT list(DISTINCT size) FROM item_windows) AS sizes FROM placed)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT
        doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM document_windows JOIN item_windows USING (run)
    )
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
