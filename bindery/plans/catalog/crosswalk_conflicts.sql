-- uses: asin_crosswalk
SELECT
    kind, identifier, count(DISTINCT primary_isbn13) AS n_primaries,
    min(primary_isbn13) AS least_primary, max(primary_isbn13) AS greatest_primary
FROM (
    SELECT 'isbn' AS kind, isbn13 AS identifier, primary_isbn13 FROM pricing
    UNION ALL SELECT 'title', title, primary_isbn13 FROM pricing
    UNION ALL SELECT 'asin', asin, primary_isbn13 FROM asin_crosswalk
)
WHERE identifier <> '' AND primary_isbn13 <> ''
GROUP BY ALL HAVING n_primaries > 1
