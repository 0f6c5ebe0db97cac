WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT
        kind, id, width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts, widths
    WHERE kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i ON d.passage = i.passage
    WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE kind = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
