WITH cells (source, raw_value) AS (
    SELECT 'books.primary_isbn', primary_isbn FROM books
    UNION ALL SELECT 'newsletter_books.primary_isbn', primary_isbn FROM newsletter_books
    UNION ALL SELECT 'pricing.isbn13', isbn13 FROM pricing
    UNION ALL SELECT 'pricing.primary_isbn13', primary_isbn13 FROM pricing
    UNION ALL SELECT 'kep_titles.isbn13', isbn13 FROM kep_titles
    UNION ALL SELECT 'retail_catalog.reference_id', reference_id FROM retail_catalog
    UNION ALL SELECT 'promo_rows.primary_isbn', primary_isbn FROM promo_rows
), judged AS (
    SELECT
        *,
        regexp_replace(regexp_replace(raw_value, '[ -]', '', 'g'), '\.0$', '') AS cleaned,
        regexp_full_match(cleaned, '97[89]\d{10}') AS shaped,
        shaped AND list_sum(
            [TRY_CAST(cleaned[i] AS INT) * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]
        ) % 10 = 0 AS sound
    FROM cells WHERE raw_value <> ''
)
SELECT
    source, raw_value,
    CASE WHEN sound THEN 'formatting' WHEN shaped THEN 'check_digit' ELSE 'malformed' END
        AS problem,
    if(sound, cleaned, NULL) AS repaired, count(*) AS n_rows
FROM judged WHERE NOT (sound AND cleaned = raw_value)
GROUP BY ALL
