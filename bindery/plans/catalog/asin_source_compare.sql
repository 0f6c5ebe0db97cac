WITH k AS (
    SELECT isbn13, asin_kep AS asin, count(*) AS n FROM kep_titles GROUP BY ALL
), c AS (
    SELECT reference_id AS isbn13, asin, count(*) AS n, count(*) FILTER (activate = 1) AS active
    FROM retail_catalog GROUP BY ALL
)
SELECT
    coalesce(k.isbn13, c.isbn13) AS isbn13, coalesce(k.asin, c.asin) AS asin,
    coalesce(k.n, 0) AS n_kep, coalesce(c.n, 0) AS n_catalog, coalesce(active, 0) AS n_active,
    CASE
        WHEN c.n IS NULL THEN 'kep_only' WHEN k.n IS NULL THEN 'catalog_only'
        WHEN active > 0 THEN 'conflict' ELSE 'agreed'
    END AS status
FROM k FULL JOIN c ON k.isbn13 IS NOT DISTINCT FROM c.isbn13 AND k.asin IS NOT DISTINCT FROM c.asin
