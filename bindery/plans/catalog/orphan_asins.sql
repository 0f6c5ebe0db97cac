WITH pairs AS (
    SELECT 'kep' AS source, asin_kep AS asin, isbn13, count(*) AS n_rows
    FROM kep_titles GROUP BY ALL
    UNION ALL
    SELECT 'catalog', asin, reference_id, count(*)
    FROM retail_catalog WHERE activate = 1 GROUP BY ALL
)
SELECT
    source, a.asin, a.isbn13,
    CASE
        WHEN a.asin IS NULL OR a.isbn13 IS NULL THEN 'incomplete'
        WHEN source = 'kep' AND '' IN (a.asin, a.isbn13) THEN 'incomplete'
        WHEN count(p.primary_isbn13) = 0 THEN 'unmapped'
        WHEN count(b.doc_id) = 0 THEN 'no_book'
        WHEN count(b.doc_id) = count(b.partner_title) THEN 'partner_only'
    END AS reason,
    n_rows
FROM pairs a
LEFT JOIN pricing p ON p.isbn13 = a.isbn13
LEFT JOIN books b ON b.primary_isbn = p.primary_isbn13
GROUP BY source, a.asin, a.isbn13, n_rows HAVING reason IS NOT NULL
