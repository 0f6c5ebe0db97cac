-- uses: book_monthly_traffic, title_subjects
WITH subjects AS (
    SELECT *, bisac[:3] AS section, count(*) OVER (PARTITION BY primary_isbn13) AS n
    FROM (SELECT DISTINCT primary_isbn13, bisac FROM title_subjects WHERE bisac <> '')
)
SELECT
    date, ['subject', 'section', NULL, 'month'][grouping(section, bisac) + 1] AS level, section,
    bisac, count(DISTINCT primary_isbn13) AS n_books, sum(gv_share / n) AS gv_share
FROM book_monthly_traffic t JOIN subjects USING (primary_isbn13)
WHERE t.gv_share IS NOT NULL
GROUP BY date, ROLLUP (section, bisac)
