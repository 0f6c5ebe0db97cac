WITH folded AS (
    SELECT *, translate(strip_accents(lower(title)), 'øđł', 'odl') AS letters FROM books
), spelt AS (
    SELECT *, replace(replace(replace(letters, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe') AS words
    FROM folded
)
SELECT
    doc_id,
    coalesce(legacy_slugs[1], trim(regexp_replace(words, '[^a-z0-9]+', '-', 'g'), '-'), '') AS slug,
    if(legacy_slugs[1] IS NULL, 'title', 'legacy') AS origin
FROM spelt
