-- uses: monthly_traffic, title_links
WITH claimed AS (
    SELECT DISTINCT asin, primary_isbn13 FROM title_links WHERE primary_isbn13 <> ''
), products AS (
    SELECT
        asin, first(title ORDER BY date DESC, title DESC) FILTER (title IS NOT NULL) AS title,
        max(date) AS last_month, sum(total_gv_pct) AS total_share
    FROM monthly_traffic ANTI JOIN claimed USING (asin)
    WHERE asin IS NOT NULL GROUP BY asin
), clues (kind, clue, product, book) AS (
    SELECT 'asin', asin, asin, NULL FROM products
    UNION ALL SELECT 'title', title, asin, NULL FROM products
    UNION ALL SELECT 'asin', asin, NULL, primary_isbn13 FROM claimed
    UNION ALL SELECT 'title', title, NULL, primary_isbn13 FROM pricing
), folded AS (
    SELECT *, translate(
        trim(clue, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM clues WHERE clue <> ''
), suggestions AS (
    SELECT p.product AS asin, min(b.book) AS suggested_isbn13, kind AS matched_by
    FROM folded p JOIN folded b USING (kind, key)
    WHERE p.product IS NOT NULL AND b.book <> ''
    GROUP BY p.product, kind HAVING count(DISTINCT b.book) = 1
    QUALIFY kind = min(kind) OVER (PARTITION BY p.product)
)
FROM products LEFT JOIN suggestions USING (asin)
